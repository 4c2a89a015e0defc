"""License notices by diagonal voting.

All runs of two words of every text are joined to the places where the license templates hold
the same run. A hit votes for its diagonal, the distance between its places in text and
template. A diagonal with votes for the whole template is a verbatim copy that begins there.
Neighbouring diagonals are merged, since an inserted or missing word shifts the rest, and a
merged span counts if its hits cover enough words of the template, and all that tell its license
from others, without being much longer.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_slices
from ledgerscope.llm.words import ALNUM_LOWER, grams, word_hashes

#: Phrases whose verbatim places are counted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of license notices, of any length, that may be quoted with small changes. Words
#: after an asterisk tell the license from others and must be there.
NOTICES = {
    "licensed under the *apache license version *2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the *mozilla public license v 2 0": "mpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu *general public license": "gpl",
    "this work is licensed under the gnu *general public license": "gpl",
    "this work is licensed under a creative commons *attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution *sharealike 4 0 international license": "cc-by-sa",
    "licensed under *cc *by *sa": "cc-by-sa",
    "licensed under *cc *by *nc": "cc-by-nc",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0",
}
RUN = 2
SLACK = 3
#: A notice may lack a fifth of its words, or two: a changed word beside the first or last one hides
#: that one too, as it is in no run any more.
COVERED = 0.8
MAY_LACK = 2
#: Places in a template are bits of longs, so many in each.
STEP = 62
#: Diagonals with a smaller share of a template's runs are chance: common words of a long license.
LEAST_VOTES = 0.02
#: Follows the last word of every text, so that texts without any hit stay in the result.
_END = np.int64(-1)


def _template_runs(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str], parts: int) -> DataFrame:
    rows = [(int(_END), -1, 0, 0, [0] * parts, "", False)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        runs = grams(word_hashes(pa.array([text]), ALNUM_LOWER)[0], RUN).view(np.int64).tolist()
        needed = [sum(1 << i for i, word in enumerate(text.split()[part * STEP :][:STEP]) if word.startswith("*")) for part in range(parts)]
        rows += [(run, number, place, len(runs), needed, label, number < len(phrases)) for place, run in enumerate(runs)]
    return docs.sparkSession.createDataFrame(rows, "run long, template int, place int, runs int, needed array<long>, label string, verbatim boolean")


def _runs(docs: DataFrame) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = word_hashes(batch["text"], ALNUM_LOWER)
        count = len(bounds) - 1
        runs = np.zeros(len(hashes), np.uint64)
        runs[: max(0, len(hashes) - RUN + 1)] = grams(hashes, RUN)
        last = bounds[1:][np.diff(bounds) > 0] - 1
        runs[last] = hashes[last]  # one word is no run
        full = np.insert(runs.view(np.int64), bounds[1:], _END)
        ends = np.concatenate([[0], bounds[1:] + np.arange(1, count + 1)]).astype(np.int32)
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "runs": pa.ListArray.from_arrays(ends, full)})

    return map_slices(docs.select("doc_id", "text"), rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<long>")


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License phrases and notices of docs (doc_id, text).

    Returns doc_id, n_words, n_base (verbatim places of phrases), first_word and last_word (the
    smallest and largest start of these, or null), base_labels, labels (with those of notices)
    and score, the greatest share of words covered of a template found. A null or empty text has no
    words. Each row of docs gives one row; other columns are ignored.
    """
    text = ["doc_id", "row"]
    parts = -(-max((len(t.split()) for t in [*phrases, *notices]), default=1) // STEP)
    places = [f"places_{part}" for part in range(parts)]
    votes = sum((F.bit_count(p) for p in places), F.lit(0))
    numbered = _runs(docs).withColumn("row", F.monotonically_increasing_id())
    hits = (
        numbered.select(*text, F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(_template_runs(docs, phrases, notices, parts)), "run")  # a row for each template word, whatever the input
        .groupBy(*text, "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(*[F.bit_or(F.expr(f"IF(place DIV {STEP} = {part}, shiftleft(1L, place % {STEP}), 0L)")).alias(p) for part, p in enumerate(places)], F.max("at").alias("last"), F.first("runs").alias("runs"), F.first("needed").alias("needed"), F.first("label").alias("label"), F.first("verbatim").alias("verbatim"))
        .where(votes >= LEAST_VOTES * F.col("runs"))
    )
    order = Window.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(True)).cast("int")
    spans = (
        hits.withColumn("apart", apart).withColumn("span", F.sum("apart").over(order))
        .withColumn("exact", F.col("verbatim") & (votes == F.col("runs")))
        .groupBy(*text, "template", "span")
        .agg(
            *[F.bit_or(p).alias(p) for p in places], F.first("runs").alias("runs"), F.first("needed").alias("needed"), F.first("label").alias("label"), F.first("verbatim").alias("verbatim"),
            F.min("diagonal").alias("begin"), F.max("last").alias("last"), F.sum(F.col("exact").cast("long")).alias("n_exact"),
            F.min(F.when(F.col("exact"), F.col("diagonal"))).alias("first_exact"), F.max(F.when(F.col("exact"), F.col("diagonal"))).alias("last_exact"),
        )
    )
    # A run covers its own word and the next, which may be the first of the next long.
    carried = [F.lit(0), *[F.shiftrightunsigned(p, STEP - 1) for p in places]]
    covered = [F.col(p).bitwiseOR(F.shiftleft(p, 1)).bitwiseOR(c).bitwiseAND(F.lit((1 << STEP) - 1)) for p, c in zip(places, carried)]
    n_covered, size = sum((F.bit_count(c) for c in covered), F.lit(0)), F.col("runs") + F.lit(RUN - 1)
    told_apart = reduce(Column.__and__, [c.bitwiseAND(F.col("needed")[part]) == F.col("needed")[part] for part, c in enumerate(covered)])
    share = n_covered / size
    enough = (n_covered >= F.least(COVERED * size, size - MAY_LACK)) & told_apart
    short = F.col("last") - F.col("begin") < 1.5 * F.col("runs") + SLACK
    found = (F.col("n_exact") > 0) | (~F.col("verbatim") & enough & short)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    is_text = F.col("template") >= 0
    return (
        spans.groupBy(*text)
        .agg(
            F.max(F.when(~is_text, F.col("last"))).cast("long").alias("n_words"),
            F.coalesce(F.sum(F.when(is_text, F.col("n_exact"))), F.lit(0)).cast("long").alias("n_base"),
            F.min(F.when(is_text, F.col("first_exact"))).cast("long").alias("first_word"),
            F.max(F.when(is_text, F.col("last_exact"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(is_text & (F.col("n_exact") > 0), F.col("label")))).alias("base_labels"),
            joined(F.collect_set(F.when(is_text & found, F.col("label")))).alias("labels"),
            F.coalesce(F.max(F.when(is_text & found, share)), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
