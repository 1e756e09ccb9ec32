"""Find licences by their sentences.

Texts are cut into sentences, which are normalised and looked up among known
licence sentences. A known sentence may run over several lines or hold colons
and semicolons: the pieces are put together for as long as a known sentence
goes on like that. The identifiers found, in order, are then matched against
rules: a rule is a sequence of identifiers that stands for a licence, and the
rule that explains the most sentences from one place on wins.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

#: Names of licences, as notices write them; a version, "license" or both may follow.
NAMES = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache", "Apache Software"),
    "GPL": ("GPL", "GPLv", "GNU GPL", "GNU GPLv", "GNU General Public"),
    "LGPL": ("LGPL", "LGPLv", "GNU LGPL", "GNU LGPLv", "GNU Lesser General Public", "GNU Library General Public"),
    "AGPL": ("AGPL", "AGPLv", "GNU AGPL", "GNU AGPLv", "GNU Affero General Public"),
    "MPL": ("MPL", "Mozilla Public"),
    "EPL": ("EPL", "Eclipse Public"),
    "ISC": ("ISC",),
    "BSD": ("BSD", "BSD 3 clause", "3 clause BSD", "new BSD", "modified BSD", "simplified BSD"),
    "Boost": ("BSL", "Boost Software"),
    "zlib": ("zlib",),
    "Unlicense": ("Unlicense",),
    "CC0": ("CC0", "Creative Commons Zero"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY SA", "Creative Commons Attribution ShareAlike", "Creative Commons Attribution Share Alike"),
    "CC-BY-ND": ("CC BY ND", "Creative Commons Attribution NoDerivatives", "Creative Commons Attribution NoDerivs"),
    "CC-BY-NC": ("CC BY NC", "Creative Commons Attribution NonCommercial"),
    "CC-BY-NC-SA": ("CC BY NC SA", "Creative Commons Attribution NonCommercial ShareAlike", "Creative Commons Attribution NonCommercial Share Alike"),
    "CC-BY-NC-ND": ("CC BY NC ND", "Creative Commons Attribution NonCommercial NoDerivatives", "Creative Commons Attribution NonCommercial NoDerivs"),
}
#: Words before the name of a licence that make a sentence a notice.
LEADS = ("licensed under", "released under", "distributed under", "available under", "licensed under the terms of", "released under the terms of", "distributed under the terms of", "available under the terms of", "license", "SPDX license identifier")
#: Longer sentences of licences and their notices, with their identifiers. Any number stands for all.
TEXTS = {
    "The MIT License": "mit-title",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit-notice",
    "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement": "as-is",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-named",
    "you may not use this file except in compliance with the License": "apache-compliance",
    "You may obtain a copy of the License at": "apache-copy",
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose": "gnu-hope",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-subject",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-redistribution",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "This is free and unencumbered software released into the public domain": "public-domain",
    "This work is in the public domain": "public-domain",
}


def _notices() -> dict[str, str]:
    """Short notices that name a licence, and the longer one of the GNU licences."""
    found = {}
    for licence, names in NAMES.items():
        gnu = licence.endswith("GPL")
        for name in names:
            for full in (name, f"{name} license", f"{name} 1", f"{name} license 1", f"{name} 1 license"):
                for end in ("", " only", " or later", " or any later version") if gnu else ("",):
                    found |= {f"{lead} {full}{end}": f"names-{licence}" for lead in LEADS}
            if gnu:
                terms = f"under the terms of the {name} License as published by the Free Software Foundation, either version 1 of the License"
                found |= {f"This program is free software: you can redistribute it and/or modify it {terms}{end}": f"free-{licence}" for end in ("", ", or (at your option) any later version")}
    return found


#: Known sentences and their identifiers.
SENTENCES = _notices() | TEXTS
#: (licence, sentence identifiers in order)
RULES = [
    *((licence, (f"names-{licence}",)) for licence in NAMES),
    *((licence, (f"free-{licence}", *more)) for licence in ("GPL", "LGPL", "AGPL") for more in ((), ("gnu-hope",))),
    ("MIT", ("mit-title", "mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    *(("Apache", (name, *more)) for name in ("apache-named", "names-Apache") for more in ((), ("apache-compliance",), ("apache-compliance", "apache-copy"))),
    ("MPL", ("mpl-subject",)),
    ("ISC", ("isc-grant",)),
    ("BSD", ("bsd-redistribution",)),
    ("BSD", ("bsd-redistribution", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("public domain", ("public-domain",)),
]

#: Where a sentence, a line or a remark in parentheses ends.
_BREAK = re.compile(r"[\n()]|[.!?:;][\"'\]]*(?=\s|\Z)")
_WORD = re.compile(r"cc0|[a-z]+|\d+(?:\.\d+)*")
#: Words that notices use or leave out at will.
_FILLERS = frozenset(("a", "an", "the", "v", "version", "international", "unported", "generic", "universal"))
#: What a notice is about, as in "this software is".
_SUBJECT = re.compile(r"(?:this|it) (?:[a-z]+ ){0,3}?is ")


def normalised(sentence: str) -> tuple[str, str | None]:
    """A sentence's words in lower case, with N for numbers and without subject and fillers, and its first number."""
    words = [w for w in _WORD.findall(sentence.lower().replace("licence", "license")) if w not in _FILLERS]
    form = " ".join(["N" if w[0].isdigit() else w for w in words])
    subject = _SUBJECT.match(form)
    return form[subject.end() :] if subject else form, next((w for w in words if w[0].isdigit()), None) if "N" in form else None


def known_forms(sentences: dict[str, str]) -> tuple[dict[str, str], set[str]]:
    """Identifiers by normalised sentence, and everything that such a sentence can begin with, up to a word's end."""
    forms = {normalised(sentence)[0]: name for sentence, name in sentences.items()}
    return forms, {form[:end] for form in forms for end in (*(m.start() for m in re.finditer(" ", form)), len(form))}


def find_licences(text: str, forms: dict[str, str], openings: set[str], rules: dict[tuple[str, ...], str]) -> list[dict]:
    """Licences in one text: licence, version, the rule's sentence identifiers, and where they begin and end.

    ``forms`` and ``openings`` come from ``known_forms``; ``rules`` maps
    identifier sequences to licences.
    """
    parts, start = [], 0
    for stop, after in (*(m.span() for m in _BREAK.finditer(text)), (len(text), len(text))):
        form, number = normalised(text[start:stop])
        if form:
            parts.append((form, number, start, stop))
        start = after
    found, k = [], 0
    while k < len(parts):
        form, version, match, after = "", None, None, k + 1
        for j in range(k, len(parts)):
            form, version = f"{form} {parts[j][0]}" if form else parts[j][0], version or parts[j][1]
            if form not in openings:
                break
            if form in forms:
                match, after = (forms[form], version, parts[k][2], parts[j][3]), j + 1
        if match:
            found.append(match)
        k = after
    longest, out, k = max(map(len, rules), default=0), [], 0
    while k < len(found):
        for size in range(min(longest, len(found) - k), 0, -1):
            names = tuple(x[0] for x in found[k : k + size])
            if names in rules:
                first, last = found[k][2], found[k + size - 1][3]
                version = next((x[1] for x in found[k : k + size] if x[1]), None)
                out.append({"licence": rules[names], "version": version, "sentences": list(names), "first": first + len(text[first:last]) - len(text[first:last].lstrip()), "last": last})
                k += size
                break
        else:
            k += 1
    return out


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """One row per licence found: doc_id, licence, version, sentences, first and last (characters of the text).

    ``sentences`` maps known sentences to identifiers. The version of a BSD
    licence is its number of clauses. Texts without licence sentences, and null
    texts, have no row. Identifiers that no rule explains are passed over; of
    equal rules the first counts. Repeated rows are scanned each.
    """
    forms, openings = known_forms(sentences)
    ordered = {tuple(names): licence for licence, names in reversed(rules)}

    def scan(batches):
        kind = pa.struct([("licence", pa.string()), ("version", pa.string()), ("sentences", pa.list_(pa.string())), ("first", pa.int64()), ("last", pa.int64())])
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column(1)):
                new = find_licences(text.as_py(), forms, openings, ordered) if text.is_valid else []
                rows += [k] * len(new)
                found += new
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *pa.array(found, kind).flatten()], ["doc_id", "licence", "version", "sentences", "first", "last"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licence string, version string, sentences array<string>, first bigint, last bigint")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names."""
    return scan_licences(read_table(spark, folder, "documents"))
