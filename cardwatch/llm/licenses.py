"""Licence recognition by sentences.

Texts are cut into sentences and normalised; sentences known from licence
texts and notices become identifiers, and the order of a text's identifiers
is matched with an ordered list of licence rules. A sentence that puts
something under licences by their names, or an SPDX tag, becomes one identifier
for each of them. All of it is column expressions over one row, so a scan needs
no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def gnu_notice(license_name: str, version: str) -> tuple[str, ...]:
    """The usual wordings of "you can redistribute it" under a version of a GNU licence."""
    grant = "you can redistribute it and/or modify it under the terms of the GNU"
    publisher = "as published by the Free Software Foundation"
    start = f"{grant} {license_name} {publisher}"
    later = "or (at your option) any later version"
    return (
        f"{start}, either version {version} of the License, {later}",
        f"{start}; either version {version} of the License, {later}",
        f"{start}; either version {version}, {later}",
        f"{start}, version {version} of the License",
        f"{start}; version {version} of the License",
        f"{start}, version {version}",
        f"{grant} {license_name} version {version} {publisher}",
    )


# Identifier and wording, or wordings, of sentences known from licence texts and notices. Any words may stand for
# a "*" at the start.
SENTENCES = {
    "apache-notice": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\")",
    ),
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-as-is": (
        "distributed under the License is distributed on an \"AS IS\" BASIS",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    "apache-title": "Apache License",
    "apache-version": "Version 2.0, January 2004",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions",
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    # What comes before names the program.
    "gpl-redistribute": gnu_notice("General Public License", "3"),
    "gpl2-redistribute": gnu_notice("General Public License", "2"),
    "lgpl3-redistribute": gnu_notice("Lesser General Public License", "3"),
    "lgpl21-redistribute": gnu_notice("Lesser General Public License", "2.1"),
    "lgpl2-redistribute": gnu_notice("Library General Public License", "2"),
    "agpl-redistribute": gnu_notice("Affero General Public License", "3"),
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "artistic2-title": "The Artistic License 2.0",
    "either-of": "Licensed under either of",
    "apache-name": "Apache License, Version 2.0",
    "mit-name": "MIT license",
    "bsd-redistribute": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "bsd-no-endorsement": (
        "* may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        "* may not be used to endorse or promote products derived from this software without specific prior written "
        "permission",
    ),
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-short": "Licensed under CC BY 4.0",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0",
    "cc0-short": "Released under CC0 1.0",
}

# Licence and the sentences that show it, in their order; earlier rules are more specific.
RULES = [
    ("Apache-2.0", ["apache-title", "apache-version"]),
    ("Apache-2.0", ["apache-notice", "apache-comply"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0", ["gpl-redistribute"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-2.0", ["gpl2-redistribute"]),
    ("BSD-3-Clause", ["bsd-redistribute", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-redistribute"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC0-1.0", ["cc0-short"]),
    ("LGPL-3.0", ["lgpl3-redistribute"]),
    ("LGPL-2.1", ["lgpl21-redistribute"]),
    ("LGPL-2.0", ["lgpl2-redistribute"]),
    ("AGPL-3.0", ["agpl-redistribute"]),
    ("GPL-3.0", ["gpl3-title"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("LGPL-3.0", ["lgpl3-title"]),
    ("LGPL-2.1", ["lgpl21-title"]),
    ("AGPL-3.0", ["agpl-title"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-title"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("EPL-2.0", ["epl2-title"]),
    ("Artistic-2.0", ["artistic2-title"]),
    ("Apache-2.0", ["either-of", "apache-name"]),
    ("MIT", ["either-of", "mit-name"]),
]

# Licence and what notices call it, beside its SPDX identifier. "license" may follow each name.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2"),
    "Apache-1.1": ("Apache Software License, Version 1.1",),
    "MIT": (),
    "ISC": (),
    "0BSD": ("Zero-Clause BSD",),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD", "FreeBSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GNU GPLv3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPLv2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPLv3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPLv3"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "Common Development and Distribution License 1.0"),
    "EUPL-1.2": ("European Union Public Licence 1.2", "EUPL, Version 1.2"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "MS-PL": ("Microsoft Public License",),
    "NCSA": ("University of Illinois/NCSA Open Source",),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "PostgreSQL": (),
    "Python-2.0": ("Python Software Foundation License Version 2",),
    "Unlicense": (),
    "WTFPL": (),
    "Zlib": (),
    "CC0-1.0": ("CC0", "Creative Commons Zero v1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
}

# What comes before the name of a licence that applies, in normalised text.
GRANT = (
    r"(?:(?:licensed|released|available|distributed|published) under|subject to|spdx license identifier)"
    r"(?: (?:the|a|an|either|any|one|both|terms|conditions|and|of|following|licenses))*"
)
# A sign of the same in the text as it stands.
GRANT_SIGN = r"(?:licensed|released|available|distributed|published)[^a-z0-9]+under|subject[^a-z0-9]+to|spdx-license"
AFTER_NAME = r"(?: licen[cs]e)?(?: only| or later| or any later version)?"

# A sentence ends at a mark before white space or the end, but not in "v. 2" or after the name of an SPDX tag, or at a
# line without letters and digits.
SENTENCE_END = (
    r"[.:;!?]+(?=\s|$)(?!(?<=\b[Vv]\.)\s+[0-9])(?!(?<=SPDX-License-Identifier:)\s)|\n[^\p{L}\p{N}\n]*\n"
)


def normalised(text: Column) -> Column:
    """Lower case, with each run of anything but ASCII letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def find_licenses(
    documents: DataFrame,
    text: str = "text",
    sentences: dict[str, str | tuple[str, ...]] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
    names: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license`` to every document.

    ``license_sentences`` lists the identifiers of known sentences in the
    order in which they stand. A rule holds if its identifiers occur in its
    order, with others allowed between them. ``licenses`` lists the licences
    of all rules that hold, in rule order and each once; ``license`` is the
    first, null without one. Null and empty texts have empty lists. Input
    columns named like an added one are replaced; repeated rows all stay.
    Known wordings are cut into sentences as the documents are; one of several
    sentences is found where these follow each other. Licences that a sentence
    applies by their ``names`` ("licensed under A or B") have identifiers such
    as ``named-MIT`` and come after those of the rules.
    """
    sentences = SENTENCES if sentences is None else sentences
    names = NAMES if names is None else names
    rules = [*(RULES if rules is None else rules), *[(name, [f"named-{name}"]) for name in names]]
    known, endings, sequences = _cut_wordings(documents.sparkSession, sentences)
    lengths = [len(s) for s in [*known, *endings]] or [0]

    def identifier(sentence: Column) -> Column:
        plain = normalised(sentence)
        pairs = [F.lit(x) for pair in known.items() for x in pair]
        whole = [F.try_element_at(F.create_map(*pairs), plain)] if pairs else []
        ended = [F.when(plain.endswith(s), F.lit(i)) for s, i in endings.items()]
        return F.coalesce(*whole, *ended, F.lit(None).cast("string"))

    # Other sentences need no normalising. Only starts of words are tried.
    sign = f"(?<![a-z0-9])(?:{_stems([*known, *endings])}|{GRANT_SIGN})"
    cut = F.filter(
        F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), SENTENCE_END),
        lambda s: (F.length(s) >= min(lengths)) & F.lower(s).rlike(sign),
    )
    # A line break may wrap a sentence or stand between a heading and a notice.
    named = F.flatten(
        F.transform(
            cut,
            lambda s: F.when(identifier(s).isNotNull(), F.array(identifier(s))).otherwise(
                F.concat(F.transform(F.split(s, "\n"), identifier), _named(s, names))
            ),
        )
    )
    joined = F.concat(F.lit("|"), F.array_join(F.filter(named, lambda i: i.isNotNull()), "||"), F.lit("|"))
    for parts, name in sequences:
        joined = F.replace(joined, F.lit("".join(f"|{i}|" for i in parts)), F.lit(f"|{name}|"))
    found = F.filter(F.split(joined, r"\|+"), lambda i: (i != "") & ~i.contains(PART))
    line = F.concat(F.lit("|"), F.array_join("license_sentences", "||"), F.lit("|"))
    holds = [
        F.when(line.like("%" + "%".join(f"|{i}|" for i in ids) + "%"), F.lit(license_id)) for license_id, ids in rules
    ]
    licenses = F.array_distinct(F.array_compact(F.array(*holds))) if holds else F.array().cast("array<string>")
    return (
        documents.withColumn("license_sentences", found)
        .withColumn("licenses", licenses)
        .withColumn("license", F.try_element_at("licenses", F.lit(1)))
    )


def _named(sentence: Column, names: dict[str, tuple[str, ...]]) -> Column:
    """Identifiers of the licences that a sentence applies by name, in their order."""
    known = {re.sub("[^a-z0-9]+", " ", n.lower()).strip(): k for k, others in names.items() for n in (k, *others)}
    if not known:
        return F.array().cast("array<string>")
    name = f"(?:{'|'.join(sorted(known, key=len, reverse=True))})"
    listed = f"{name}{AFTER_NAME}(?: (?:and|or)(?: the)? {name}{AFTER_NAME})*"
    plain = normalised(sentence)
    applied = F.array_join(F.regexp_extract_all(plain, F.lit(rf"\b{GRANT} ({listed})\b"), F.lit(1)), " ")
    found = F.regexp_extract_all(applied, F.lit(rf"\b({name})\b"), F.lit(1))
    identifiers = F.create_map(*[F.lit(x) for n, k in known.items() for x in (n, f"named-{k}")])
    return F.when(F.lower(sentence).rlike(GRANT_SIGN), F.transform(found, lambda n: F.try_element_at(identifiers, n))
                  ).otherwise(F.array().cast("array<string>"))


PART = "#"  # in the names of sentences that are known only as part of a wording


def _cut_wordings(
    spark: SparkSession, sentences: dict[str, str | tuple[str, ...]]
) -> tuple[dict[str, str], dict[str, str], list[tuple[list[str], str]]]:
    """Names of normalised sentences and of sentence endings, and the names that make up longer wordings."""
    wordings = [(k, w) for k, ws in sentences.items() for w in ([ws] if isinstance(ws, str) else ws)]
    if not wordings:
        return {}, {}, []
    cut = [F.transform(F.split(F.lit(w), SENTENCE_END), normalised).alias(str(i)) for i, (_, w) in enumerate(wordings)]
    parts = [[s for s in found if s] for found in spark.range(1).select(*cut).first()]
    known, endings, sequences = {}, {}, []
    for (name, wording), found in zip(wordings, parts, strict=True):
        if len(found) == 1:
            (endings if wording.startswith("*") else known)[found[0]] = name
    for (name, wording), found in zip(wordings, parts, strict=True):
        if len(found) > 1:
            names = []
            for i, sentence in enumerate(found):
                group = endings if wording.startswith("*") and i == 0 else known
                names.append(group.setdefault(sentence, f"{name}{PART}{len(known) + len(endings)}"))
            sequences.append((names, name))
    return known, endings, sorted(sequences, key=lambda s: -len(s[0]))


def _stems(known: list[str]) -> str:
    """A pattern for one rare word of each known sentence, to pass over other sentences early."""
    return "|".join(sorted({max(s.split(), key=len) for s in known if s})) or "$^"
