"""License notices in texts, by an exact set-similarity join with notice templates.

Texts are cut into overlapping blocks of words, so that every notice lies whole
in one of them wherever its lines break.  A block holds a template when it has
at least ``threshold`` of the template's distinct words (containment).  The
words of all templates are ordered by how often the whole corpus uses them,
rarest first; a block can only reach the threshold if it has one of the first
``n - needed + 1`` words of a template in that order (prefix filter).  Pairs
found that way pass a length and a positional filter before the overlap is counted.

Only built-in column functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a license outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Public notices by which works declare their license.
TEMPLATES = {
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"],
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "gpl": ["licensed under the GNU General Public License",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "mpl": ["subject to the terms of the Mozilla Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}


def words_of(text: Column) -> Column:
    """Lower-case words of a text, an empty array for a null one."""
    # F.lower also changes letters beyond A-Z, but none of them into a word of a phrase or template.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Array of (start, label) of each place where a phrase's words stand in a row."""
    def places(parts: list[str], label: str) -> Column:
        last = len(parts) - 1

        def ends_at(i: Column) -> Column:
            hit = F.get(words, i) == parts[last]
            for k in range(last):
                hit = hit & (F.get(words, i - (last - k)) == parts[k])
            return hit

        ends = F.filter(F.sequence(F.lit(0), F.size(words) - 1), ends_at)
        return F.when(F.array_contains(words, parts[last]), F.transform(
            ends, lambda i: F.struct((i - last).cast("long").alias("start"), F.lit(label).alias("label"))))

    empty = F.array().cast("array<struct<start:bigint,label:string>>")
    return F.concat(*[F.coalesce(places(p.split(), label), empty) for p, label in phrases.items()])


def _template_words(templates: Mapping[str, Sequence[str]]) -> list[tuple[str, list[str]]]:
    split = lambda text: [w for w in re.split(SEPARATORS, text.lower()) if w]
    return [(label, sorted(set(split(t)))) for label, texts in templates.items() for t in texts]


def template_matches(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                     threshold: float = 0.9) -> DataFrame:
    """(doc_id, text_key, block, label, score) for every block and template at or above the threshold.

    ``block`` is the number of the block's first word over the step between
    blocks; ``text_key`` is the text's hash, which tells apart rows that share
    a doc_id.  Null and empty texts have no blocks.
    """
    sets = _template_words(templates)
    known = sorted({w for _, ws in sets for w in ws})
    step = max(len([w for w in re.split(SEPARATORS, t) if w]) for ts in templates.values() for t in ts)
    spark = docs.sparkSession
    text = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))

    # the templates' words are a fixed list, so these tables may be broadcast and their counts read here
    listed = spark.range(1).select(F.explode(F.array(*map(F.lit, known))).alias("word"))
    counts = {r["word"]: r["count"] for r in text.select(F.explode("words").alias("word"))
              .join(F.broadcast(listed), "word").groupBy("word").count().collect()}
    order = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}

    rows = []
    for label, ws in sets:
        ranks = sorted(order[w] for w in ws)
        needed = math.ceil(threshold * len(ws) - 1e-9)
        for at, rank in enumerate(ranks[:len(ws) - needed + 1]):
            rows.append(F.struct(
                F.lit(next(w for w in ws if order[w] == rank)).alias("word"), F.lit(rank).alias("rank"),
                F.lit(at).alias("at"), F.array(*map(F.lit, ranks)).alias("ranks"),
                F.lit(needed).alias("needed"), F.lit(label).alias("label")))
    prefixes = spark.range(1).select(F.inline(F.array(*rows)))
    rank_of = F.create_map(*[x for w, i in order.items() for x in (F.lit(w), F.lit(i))])

    # rows carry one block each, never the whole text, so a long text costs no more than its length
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int"))
    blocks = text.where(F.size("words") > 0).select("doc_id", "text_key", F.posexplode(F.transform(
        starts, lambda i: F.array_distinct(F.slice("words", i * step + 1, F.lit(2 * step))))).alias("block", "words"))
    hits = blocks.select("*", F.explode("words").alias("word")).join(F.broadcast(prefixes), "word")
    ranked = hits.withColumn("has", F.array_sort(F.filter(
        F.transform("words", lambda w: F.element_at(rank_of, w)), lambda r: r.isNotNull()))).drop("words")
    n, m = F.size("ranks"), F.size("has")
    before = F.array_position("has", F.col("rank")) - 1
    within_reach = F.least(F.col("at"), before) + F.least(n - F.col("at"), m - before)
    overlap = F.size(F.array_intersect("ranks", "has"))
    return (ranked.where(m >= F.col("needed")).where(within_reach >= F.col("needed"))
            .where(overlap >= F.col("needed"))
            .select("doc_id", "text_key", "block", "label", (overlap / n).alias("score")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): where licenses are named and which notices it has.

    n_words and the phrase columns count words of the whole text from 0;
    ``labels`` adds the labels of matched templates to ``base_labels``;
    ``score`` is the highest containment of a matched template, else 0.  Null
    and empty texts have no words and no labels.  Repeated rows each keep their
    row; other columns of ``docs`` are not read.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    places = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                          _phrase_places(F.col("words"), phrases).alias("places"))
    matched = (template_matches(docs, templates, threshold).groupBy("doc_id", "text_key")
               .agg(F.collect_set("label").alias("found"), F.max("score").alias("score")))
    both = places.alias("d").join(matched.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
                                  & (F.col("d.text_key") == F.col("m.text_key")), "left")
    base = F.array_sort(F.array_distinct(F.col("places.label")))
    return both.select(
        "d.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
