"""Tell which licence a file is under: by its own statement, or by its nearest directory's licence file.

Statements are compared with known wordings by the cosine of sparse TF-IDF
vectors: single lines and whole paragraphs with usual notices, and licence files
as a whole with the full texts in `license_texts`. A statement that stands in millions of files is compared once. Files
without one inherit from the nearest directory above them that holds a licence
file; this too is worked out once per directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed

#: SPDX name and usual wording of a notice or of a licence text's opening.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met. Use of this source code is governed by a BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under the CC0 1.0 license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
_GNU_NOTICE = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
               "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later "
               "version.")
#: The usual notice in source files, a paragraph long.
NOTICES = (
    ("GPL-1.0", _GNU_NOTICE.format("program", "General", "1")),
    ("GPL-2.0", _GNU_NOTICE.format("program", "General", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("program", "General", "3")),
    ("LGPL-2.0", _GNU_NOTICE.format("library", "Library General", "2")),
    ("LGPL-2.1", _GNU_NOTICE.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("library", "Lesser General", "3")),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to "
                "this software to the public domain worldwide. This software is distributed without any warranty."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3 or any later version published by the Free Software Foundation"),
)
#: Lines with one of these are statements to be compared.
CUES = r"(?i)licen[sc]e|permission is hereby|redistribution and use|public domain|free software|\bCC[ -](?:BY|0)"
#: Into how many parts the files with one and the same statement are dealt.
_SALTS = 16
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"


#: Lines without letters and digits part paragraphs, also within comments.
_PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*(?=\n)"


def wordings() -> list[tuple[str, str]]:
    """Name and wording of all known notices and full licence texts."""
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*TEMPLATES, *NOTICES, *((t.stem, t.read_text(encoding="utf-8")) for t in texts)]


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def _template_vectors(spread: DataFrame, idf: Column, templates: list[tuple[str, str]]) -> DataFrame:
    """Per template term: its idf, and its weight in the unit vector of each template that has it."""
    known = spread.sparkSession.createDataFrame([(i, text) for i, (_, text) in enumerate(templates)], "template int, statement string")
    counts = _term_counts(known, "template")
    weighted = spread.join(F.broadcast(counts), "term").select("template", "term", idf.alias("idf"), (F.col("tf") * idf).alias("w"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "template").groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", (F.col("w") / F.col("norm")).alias("v"))).alias("vectors"))


def _term_counts(statements: DataFrame, key: str) -> DataFrame:
    return (statements.select(key, F.explode(_terms(F.col("statement"))).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def _best_licenses(statements: DataFrame, least: float) -> DataFrame:
    """(key, license, similarity) of the statements that reach `least` for a template; key is the statement's digest.

    The dot products need the weights of template terms only, which are as many
    as the wordings have and go to every task. As no idf is below 1, the terms
    that no template has give a vector at least the length of their counts.
    Only statements that could still reach `least` with that length look up
    the weights of all their terms, so the many long paragraphs that merely
    mention a licence never send theirs anywhere.
    """
    templates = wordings()
    keyed = statements.groupBy(F.md5("statement").alias("key")).agg(F.first("statement").alias("statement"))
    keyed = checkpointed(keyed.where(F.col("key").isNotNull())).repartition("key")
    known = statements.sparkSession.createDataFrame([(text,) for _, text in templates], "statement string")
    seen = keyed.select("statement").unionAll(known).select(F.explode(F.array_distinct(_terms(F.col("statement")))).alias("term"))
    spread = checkpointed(seen.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.log((1 + F.lit(keyed.count() + len(templates))) / (1 + F.col("df"))) + 1

    counts = _term_counts(keyed, "key")
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    length = F.struct(F.lit(-1).alias("template"), (weight * weight).alias("part"))
    products = F.transform("vectors", lambda vector: F.struct(vector["template"].alias("template"), (weight * vector["v"]).alias("part")))
    parts = (counts.join(F.broadcast(_template_vectors(spread, idf, templates)), "term", "left")
             .select("key", F.inline(F.concat(F.array(length), F.coalesce(products, F.array().cast("array<struct<template:int,part:double>>")))))
             .groupBy("key", "template").agg(F.sum("part").alias("part")))
    sums = parts.groupBy("key").agg(F.sum(F.when(F.col("template") < 0, F.col("part"))).alias("square"),
                                    F.collect_list(F.when(F.col("template") >= 0, F.struct("template", "part"))).alias("products"))
    possible = F.filter("products", lambda product: product["part"] >= (least - 1e-9) * F.sqrt("square"))
    candidates = checkpointed(sums.select("key", possible.alias("products")).where(F.size("products") > 0))

    exact = F.col("tf") * idf
    norms = (_term_counts(keyed.join(candidates.select("key"), "key", "left_semi"), "key").join(spread, "term")
             .groupBy("key").agg(F.sqrt(F.sum(exact * exact)).alias("norm")))
    names = F.array(*[F.lit(name) for name, _ in templates])
    scores = (candidates.join(norms, "key").select("key", "norm", F.inline("products"))
              .select("key", names[F.col("template")].alias("license"), (F.col("part") / F.col("norm")).alias("similarity"))
              .where(F.col("similarity") >= least))
    best = scores.groupBy("key").agg(F.min(F.struct((-F.round("similarity", 9)).alias("s"), "license")).alias("best"))
    return best.select("key", "best.license", (-F.col("best.s")).alias("similarity"))


def match_statements(statements: DataFrame, least: float = 0.6) -> DataFrame:
    """The best-matching licence of each distinct `statement`: (statement, license, similarity).

    Term weights come from all statements and templates together. Statements
    that reach `least` for no template are left out; of equal matches the
    first name in the alphabet wins.
    """
    distinct = statements.select("statement").distinct()
    return (distinct.withColumn("key", F.md5("statement")).join(_best_licenses(distinct, least), "key")
            .select("statement", "license", "similarity"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, least: float = 0.6) -> DataFrame:
    """`files` (path, text, any other columns but text) with license, similarity and license_path.

    license_path is the file that states the licence: the file itself, or the
    licence file of the nearest directory above or beside it. All three are
    null where there is neither. If a file has several statements, or a
    directory several licence files, the closest match counts, then the first
    in the alphabet. Null texts state nothing; a file without a path inherits
    nothing. Rows are kept as they are, repeated ones too.
    """
    columns = [c for c in files.columns if c not in ("text", "license", "similarity", "license_path")]
    name = F.regexp_extract("path", r"[^/]*$", 0)
    cued = lambda pattern: F.filter(F.split("text", pattern), lambda part: part.rlike(CUES))
    whole = F.when(name.rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    stated = files.select(*columns, F.when(F.col("text").rlike(CUES), F.array_sort(F.array_distinct(F.concat(
        cued("\n"), cued(_PARAGRAPHS), whole)))).alias("__stated"))
    # Many files state the same: each set of statements is compared once, under its digest.
    stated = checkpointed(stated.withColumn("__set", F.sha2(F.array_join("__stated", "\0"), 256)))
    sets = stated.where(F.col("__set").isNotNull()).groupBy("__set").agg(F.first("__stated").alias("__stated"))
    each = checkpointed(sets.select("__set", F.explode("__stated").alias("statement")))
    matched = _best_licenses(each.select("statement"), least)
    own = (each.select("__set", F.md5("statement").alias("key")).join(matched, "key").groupBy("__set")
           .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("__own"))
           .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))))
    rows = stated.drop("__stated").withColumn("__salt", F.pmod(F.xxhash64("path"), F.lit(_SALTS)).cast("int"))
    silent = rows.where(F.col("__set").isNull()).withColumn("__own", F.lit(None).cast(own.schema["__own"].dataType))
    known = checkpointed(rows.where(F.col("__set").isNotNull()).join(own, ["__set", "__salt"], "left")
                         .unionByName(silent).drop("__set", "__salt"))

    folder = _folder(F.col("path"))
    declared = (known.where(F.col("__own").isNotNull() & name.rlike(LICENSE_FILE))
                .groupBy(folder.alias("above"))
                .agg(F.min(F.struct(F.col("__own.s").alias("s"), F.col("__own.license").alias("license"), "path")).alias("found")))
    folders = known.where(F.col("__own").isNull() & F.col("path").isNotNull()).select(folder.alias("__folder")).distinct()
    parts = F.split("__folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.select("__folder", F.explode(F.array_distinct(above)).alias("above")).join(declared, "above")
               .groupBy("__folder").agg(F.max_by("found", F.length("above")).alias("__inherited")))
    both = known.withColumn("__at", F.when(F.col("__own").isNull(), folder)).join(
        nearest, F.col("__at") == F.col("__folder"), "left")
    return both.select(*columns, F.coalesce("__own.license", "__inherited.license").alias("license"),
                       (-F.coalesce("__own.s", "__inherited.s")).alias("similarity"),
                       F.when(F.col("__own").isNotNull(), F.col("path")).otherwise(F.col("__inherited.path")).alias("license_path"))
