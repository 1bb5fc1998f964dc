"""Licence notices in texts, by named phrases and by their likeness to standard wordings.

A standard wording is found wherever a block of text holds most of its distinct
words, in whatever order and however the lines are broken.  Blocks overlap by
half and are at least twice as long as the wordings that they are compared with,
so a notice always lies whole in one of them.

Blocks and wordings are joined as sets of words, exactly and without comparing
all pairs.  Words are ordered by how many documents hold them, rarest first.
Two sets that share enough words share one among the first few of each (prefix
filter); a block with too few words of the wordings can match none (length
filter); and the places of the shared word tell how many more can be shared
(positional filter).  Pairs that pass are counted in full.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, small letters and characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Names of licences, and the label that each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Standard wordings of licence notices, by label.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc", "Licensed under CC BY 4.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)


def words(text: str | Column) -> Column:
    """The words of a text, A to Z in lower case; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _named(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def phrase_places(text: str, phrases: Mapping[str, str] = PHRASES) -> Column:
    """``n_words`` of a text and ``places``, the first word (from 0) and label of each phrase that stands in it."""
    split = {tuple(phrase.split()): label for phrase, label in phrases.items()}
    last = sorted({phrase[-1] for phrase in split})

    def places(found: Column) -> Column:
        def label(word: Column, i: Column) -> Column:
            out = F.lit(None).cast("string")
            for phrase, name in split.items():
                here = reduce(lambda a, b: a & b, (
                    (F.get(found, i + k) if k else word).eqNullSafe(F.lit(part)) for k, part in enumerate(phrase)))
                out = F.when(here, name).otherwise(out)
            return F.struct(i.cast("long").alias("start"), out.alias("label"))

        none = F.array().cast("array<struct<start:bigint,label:string>>")
        holds = F.arrays_overlap(found, F.array(*map(F.lit, last)))
        return F.struct(F.size(found).cast("long").alias("n_words"), F.when(
            holds, F.filter(F.transform(found, label), lambda p: p["label"].isNotNull())).otherwise(none).alias("places"))

    return _named(words(text), places)


def _rarest_first(docs: DataFrame, text: str, vocabulary: Sequence[str]) -> list[str]:
    """The vocabulary, ordered by how many documents hold each word."""
    held = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words(text))).alias("word"))
    # One row per word of the notices, whatever the number of documents.
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES,
                 share: float = 0.8) -> DataFrame:
    """Every block of text that holds at least ``share`` of the distinct words of a standard wording.

    Returns ``key``, ``text_hash`` (XXH64 of the text, which tells rows with
    equal keys apart), ``label``, ``start`` and ``length`` of the block in words
    and ``share``.  A notice on the border of blocks may be found in two.  Equal
    rows give equal results, a null or empty text none.  ``notices`` is a short
    list: its distinct words become part of the query, at most 5,000 of them.
    """
    sets = [(label, re.findall(_WORD, text.translate(str.maketrans(_UPPER, _LOWER)))) for label, text in notices]
    vocabulary = sorted({w for _, found in sets for w in found})
    if len(vocabulary) > 5_000:
        raise ValueError(f"{len(vocabulary)} distinct words in notices; compare them in several calls")
    place = {w: i for i, w in enumerate(_rarest_first(docs, text, vocabulary))}
    rows = []
    for label, found in sets:
        own = sorted(set(found), key=place.__getitem__)
        # Rounded, as 0.8 * 5 and the like must not come out above a whole number.
        required = max(1, math.ceil(round(share * len(own), 9)))
        span = 1 << max(3, (len(found) - 1).bit_length())
        rows += [(span, own[i], i, label, own, required) for i in range(len(own) - required + 1)]
    names = ("span", "word", "place", "label", "notice", "required")
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows))))
    rare = sorted({row[1] for row in rows})
    least = {span: min(row[5] for row in rows if row[0] == span) for span in {row[0] for row in rows}}

    def blocks(found: Column) -> Column:
        def of(span: int) -> Column:
            last = F.greatest(F.ceil(F.size(found) / span) - 2, F.lit(0)).cast("int")
            return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
                F.lit(span).alias("span"), F.lit(least[span]).alias("least"), (i * span).alias("start"),
                F.slice(found, i * span + 1, F.lit(2 * span)).alias("words")))

        held = F.arrays_overlap(found, F.array(*map(F.lit, rare)))
        return F.when(held, F.concat(*map(of, sorted(least))))

    ordered = F.array_intersect(F.array(*map(F.lit, place)), F.col("block.words"))
    size = F.size("own")
    candidates = (
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                    F.explode(_named(words(text), blocks)).alias("block"))
        .select("key", "text_hash", "block.span", "block.least", "block.start",
                F.size("block.words").alias("length"), ordered.alias("own"))
        .filter(size >= F.col("least"))
        .select("*", F.posexplode(F.slice("own", F.lit(1), size - F.col("least") + 1)).alias("at", "word"))
        .join(F.broadcast(prefixes), ["span", "word"])
        .filter(F.least(F.size("notice") - F.col("place"), size - F.col("at")) >= F.col("required")))
    shared = F.size(F.array_intersect("own", "notice"))
    return (candidates.filter(shared >= F.col("required"))
            .select(F.col("key").alias(key), "text_hash", "label", F.col("start").cast("long"),
                    F.col("length").cast("long"), (shared / F.size("notice")).alias("share")).distinct())


def label_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
                    notices: Sequence[tuple[str, str]] = NOTICES, share: float = 0.8) -> DataFrame:
    """Each document's licences: one row per input row, repeated and null keys included.

    Returns ``key``, ``n_words``, ``places`` (of phrases: first word and label),
    ``labels`` (of phrases and notices, each once, in order) and ``score``: 1
    where a phrase stands, else the greatest share of a notice found, else 0.
    """
    found = (find_notices(docs, key, text, notices, share).groupBy(F.col(key).alias("_key"), "text_hash")
             .agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share")))
    own = docs.select(F.col(key), F.xxhash64(text).alias("own_hash"), phrase_places(text, phrases).alias("own"))
    named = F.col("own.places")
    return own.join(found, own[key].eqNullSafe(found["_key"]) & (F.col("own_hash") == F.col("text_hash")), "left").select(
        key, F.col("own.n_words").alias("n_words"), named.alias("places"),
        F.array_sort(F.array_union(named["label"], F.coalesce("noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
