"""Licence scan of a file tree: TF-IDF similarity of notices to templates, then inheritance from directories.

Each line of a file, alone and with the next one, is compared with notice templates by the cosine of sparse TF-IDF
vectors. Versions and variants have to agree. A file without a notice of its own inherits from the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written

# Titles, headers and opening lines of common licences, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal, CC0 1.0 Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["ISC License", "Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999",
                 "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007",
                 "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MIT": ["Released under the MIT License", "The MIT License (MIT)", "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "The Unlicense"],
    "Zlib": ["zlib License", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"],
}
# Words that tell versions and variants of a licence apart. A notice has the same ones as its template.
VARIANTS = ["1", "2", "3", "4", "affero", "lesser", "library", "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicen[cs]e)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _any_word(words: set[str]) -> str:
    """A pattern for texts that have one of the words, with those of one first letter together."""
    by_letter = defaultdict(list)
    for word in sorted(words):
        by_letter[word[0]].append(word[1:])
    return "(?<![a-z0-9])(?:" + "|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in by_letter.items()) + ")(?![a-z0-9])"


def template_weights(files: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    """license, notice (its number), term, tf and idf of the templates' terms; idf by the share of files that hold a term."""
    spark = files.sparkSession
    notices = [(name, notice) for name, found in templates.items() for notice in found]
    names = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(i).alias("notice"), F.lit(text).alias("text")) for i, (name, text) in enumerate(notices)))
    terms = (spark.range(1).select(F.inline(names)).select("license", "notice", F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("license", "notice", "term").agg(F.count("*").alias("tf")))
    vocabulary = [r[0] for r in terms.select("term").distinct().collect()]  # the templates' words only
    found = files.select(F.explode(F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("term"))
    total = files.agg(F.count("*").alias("files"))
    idf = F.log((F.col("files") + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    return (terms.join(found.groupBy("term").agg(F.count("*").alias("df")), "term", "left").join(F.broadcast(total))
            .select("license", "notice", "term", "tf", idf.alias("idf"), (F.log(F.col("files") + 1) + 1).alias("unknown_idf")))


def _can_match(terms: Column, idf: Column, unknown: float, least: float) -> Column:
    """Whether the templates' words have enough of a line's weight for a cosine of ``least`` with any template."""
    def add(sums: Column, term: Column) -> Column:
        n = F.when(term == sums["term"], sums["n"] + 1).otherwise(1)
        weight = F.try_element_at(idf, term)
        square = lambda w: (2 * n - 1) * w * w  # n squared, less the square of n - 1
        return F.struct(term.alias("term"), n.alias("n"), (sums["known"] + F.coalesce(square(weight), F.lit(0.0))).alias("known"),
                        (sums["all"] + square(F.coalesce(weight, F.lit(unknown)))).alias("all"))

    none = F.struct(F.lit("").alias("term"), F.lit(0).alias("n"), F.lit(0.0).alias("known"), F.lit(0.0).alias("all"))
    # a little less than asked, as similarities are rounded
    return F.aggregate(F.sort_array(terms), none, add, lambda sums: sums["known"] >= (least - 1e-5) * abs(least - 1e-5) * sums["all"])


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.6) -> DataFrame:
    """doc_id, path, license, similarity, and the directory it is inherited from (null: the file's own notice).

    ``files`` has doc_id, path and text. A line, or a line with the next one, is a notice if its cosine with a template is at
    least ``least`` and both name the same version and variant; the most similar one counts, of equals the first by name.
    Files with no notice above or in them have a null license, as do null and empty texts without a licensed directory. A
    null path inherits nothing. Rows with equal ids and paths share the best result of them all. Further columns are left out.
    """
    files = files.select("doc_id", "path", "text")
    rows = template_weights(files, templates or TEMPLATES).collect()  # one for each word of the templates
    license_of = {r["notice"]: r["license"] for r in rows}
    weights = {(r["notice"], r["term"]): r["tf"] * r["idf"] for r in rows}
    idf, unknown = {r["term"]: r["idf"] for r in rows}, rows[0]["unknown_idf"]
    norm = {k: sum(w * w for (n, _), w in weights.items() if n == k) ** 0.5 for k in license_of}
    variants = {k: sum(n == k and t in VARIANTS for n, t in weights) for k in license_of}

    # A line as similar as asked shares one of these terms: a template's others alone are too light for that.
    telling = set()
    for name in norm:
        left = 0.0
        for weight, term in sorted((w, t) for (n, t), w in weights.items() if n == name):
            left += weight * weight
            if left**0.5 >= least * norm[name]:
                telling.add(term)

    line = ["doc_id", "path", "line"]
    text = F.split("text", "\n")
    pairs = F.transform(text, lambda words, i: F.struct(words.alias("words"), F.get(text, i + 1).alias("next")))
    lines = files.select("doc_id", "path", F.posexplode(pairs).alias("at", "pair")).where(F.lower("pair.words").rlike(_any_word(telling)))
    lines = lines.select("doc_id", "path", "at", F.posexplode(F.array("pair.words", F.concat_ws(" ", "pair.words", "pair.next"))).alias("joined", "words"))
    lines = lines.select("doc_id", "path", (2 * F.col("at") + F.col("joined")).alias("line"), _terms(F.col("words")).alias("terms"))
    known = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    lines = lines.where(_can_match(F.col("terms"), known, unknown, least))
    counted = lines.select(*line, F.explode("terms").alias("term")).groupBy(*line, "term").agg(F.count("*").alias("n"))
    counted = written(counted, "notice-terms")

    share = lambda k, w, t: F.struct(F.lit(license_of[k]).alias("license"), F.lit(k).alias("notice"), F.lit(w / norm[k]).alias("share"),
                                     F.lit(t in VARIANTS).alias("variant"), F.lit(variants[k]).alias("variants"))
    parts_of = {t: F.array(*(share(k, w, t) for (k, u), w in weights.items() if u == t)) for t in idf}
    shares = F.create_map(*(x for t, found in parts_of.items() for x in (F.lit(t), found)))
    weighted = counted.select(*line, F.col("term").isin(VARIANTS).alias("varies"), (F.col("n") * F.coalesce(F.try_element_at(known, F.col("term")), F.lit(unknown))).alias("weight"),
                              F.try_element_at(shares, F.col("term")).alias("shares"))
    length = weighted.groupBy(*line).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.count_if("varies").alias("named"))
    product = weighted.select(*line, "weight", F.inline("shares")).groupBy(*line, "license", "notice", "variants").agg(
        F.sum(F.col("weight") * F.col("share")).alias("product"), F.count_if("variant").alias("agreed"))
    l, m = length.alias("l"), product.where(F.col("agreed") == F.col("variants")).alias("m")
    scores = m.join(l, F.expr("m.doc_id <=> l.doc_id and m.path <=> l.path and m.line = l.line and m.agreed = l.named")).select(
        "m.doc_id", "m.path", "license", F.round(F.col("product") / F.col("length"), 6).alias("similarity")).where(F.col("similarity") >= least)
    # of equally similar templates the first by name
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "license", "similarity"))
    own = written(scores.groupBy("doc_id", "path").agg(best.alias("best")), "own-notices")  # mostly small, which Spark knows of a table

    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    licensed = (own.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).groupBy(directory.alias("directory")).agg(F.min("best").alias("from_directory")))
    places = files.select("doc_id", "path").distinct()
    above = places.where(F.col("path").isNotNull()).select("doc_id", "path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth")).select(
        "doc_id", "path", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("directory"))
    nearest = (above.join(licensed, "directory").groupBy("doc_id", "path")
               .agg(F.max_by(F.struct("directory", "from_directory"), "depth").alias("nearest")))

    p, o, n = files.select("doc_id", "path").alias("p"), own.alias("o"), nearest.alias("n")
    result = F.coalesce("o.best", "n.nearest.from_directory")
    return (p.join(o, F.expr("p.doc_id <=> o.doc_id and p.path <=> o.path"), "left").join(n, F.expr("p.doc_id <=> n.doc_id and p.path <=> n.path"), "left")
            .select("p.doc_id", "p.path", result["license"].alias("license"), result["similarity"].alias("similarity"),
                    F.when(F.col("o.best").isNull(), F.col("n.nearest.directory")).alias("inherited_from")))
