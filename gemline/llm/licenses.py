"""Licences stated in documents, recognised by their sentences.

Known licence sentences have an identifier.  A text is searched for them where a line or a sentence begins, whatever
signs and line ends stand between the words, and each find is mapped to its identifier.  Some sentences have a free
part, such as the name of an organisation.  Ordered rules then read the sequence of identifiers: a licence is found
where all sentences of its rule stand one after another.  Sentences that a rule has used are not read again, so a
notice with an extra clause is not taken for the shorter licence.

Everything runs as column expressions within the row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREE = "…"  # stands for a free part of up to 200 characters
#: Sentences that give notice of a licence, with their identifiers.
SENTENCES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use … except in compliance'
    " with the License": "apache2",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache2-copy",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
    " to permit persons to whom the Software is furnished to do so, subject to the following conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the Software": "mit-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "Neither the name of … may be used to endorse or promote products derived from this software without specific prior"
    " written permission": "bsd-names",
    "The name of … may not be used to endorse or promote products derived from this software without specific prior"
    " written permission": "bsd-names",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "To the extent possible under law, … has waived all copyright and related or neighboring rights to …": "cc0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl2",
    "All rights reserved": "reserved",
}
#: Titles by which a text may say that it is licensed, as in "Released under the MIT License".
TITLES = {
    "MIT License": "MIT", "Apache License, Version 2.0": "Apache-2.0", "ISC License": "ISC", "Unlicense": "Unlicense",
    "BSD 3-Clause License": "BSD-3-Clause", "BSD 2-Clause License": "BSD-2-Clause",
    "Mozilla Public License, v. 2.0": "MPL-2.0", "CC0 1.0 Universal": "CC0-1.0",
    "Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "CC BY 4.0": "CC-BY-4.0", "CC BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC 4.0": "CC-BY-NC-4.0",
}
#: What else the notices say; it does not tell one licence from another.
TERMS = (
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on"
    ' an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "See the License for the specific language governing permissions and limitations under the License",
    "IN NO EVENT SHALL … BE LIABLE FOR ANY …",
    "THIS SOFTWARE IS PROVIDED BY … AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, …",
    "See the GNU … for more details",
    "You should have received a copy of the GNU … along with …",
    "If a copy of the MPL was not distributed with this file, You can obtain one at …",
)
#: Rules in the order in which they are tried: a licence and the sentences that state it.
RULES = [
    ("BSD-3-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2", "apache2-copy")),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    ("MPL-2.0", ("mpl2",)),
]
for _title, _short, _versions in (("", "GPL", ("2", "3")), ("Lesser ", "LGPL", ("2.1", "3")), ("Affero ", "AGPL", ("3",))):
    for _v in _versions:
        _gnu, _name = f"GNU {_title}General Public License", f"{_short}-{_v if '.' in _v else _v + '.0'}"
        _free = f"is free software; you can redistribute it and/or modify it under the terms of the {_gnu}"
        _by = "as published by the Free Software Foundation"
        for _what in ("program", "library", "software", "file"):
            SENTENCES[f"This {_what} {_free} {_by}, either version {_v} of the License, or (at your option) any later version"] = f"{_name}-or-later"
            SENTENCES[f"This {_what} {_free} {_by}, version {_v} of the License"] = f"{_name}-only"
            SENTENCES[f"This {_what} {_free} version {_v} {_by}"] = f"{_name}-only"
        TITLES |= {f"{_gnu}, version {_v}": f"{_name}-only", f"{_gnu} v{_v}": f"{_name}-only", f"{_gnu}, version {_v} or later": f"{_name}-or-later"}
# a licence named by its title or its SPDX tag is its own sentence
NAMES = list(dict.fromkeys([name for name, _ in RULES] + list(TITLES.values()) + [i for i in SENTENCES.values() if i[0].isupper()]))
RULES += [(name, (name,)) for name in NAMES] + [("all-rights-reserved", ("reserved",))]

#: What a licence sentence contains; other sentences are passed over.
CUE = r"(?i)licen[sc]e|redistribut|free software|unencumbered|permission|copyright|rights reserved|endorse|CC BY|CC0"
#: A line end with the comment signs, bullets and item numbers that start the next line.  The loops never give back what they read.
_LINE_START = r"\n[\s#*;/-]*+(?:[0-9]\.\s*+)?+"
_SPLIT = r"(?<=[.;!?]) (?=[^a-z])|\n"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9…]+", " ", sentence.lower()).strip()


def _pattern(sentence: str, between: str, free: str) -> str:
    return between.join(free if word == FREE else word for word in normalised(sentence).split())


_WORDS = [*SENTENCES, *TERMS]
_STATED = r"(?:this \w++ is )?(?:licensed|released|distributed) under (?:the terms of )?(?:the |an? )?"
_GAP = r"[^a-z0-9]++"
#: Any known sentence that begins and ends where a line or a sentence does, the longest first.
KNOWN = (r"(?is)(?<=^|\n|[.;:!?)] )(" + "|".join(
    [_pattern(s, _GAP, r".{1,200}?") for s in sorted(_WORDS, key=len, reverse=True)]
    + [_STATED.replace(" ", _GAP) + "(?:" + "|".join(_pattern(t, _GAP, "") for t in sorted(TITLES, key=len, reverse=True)) + ")",
       r"spdx-license-identifier: ?(?:" + "|".join(re.escape(n.lower()) for n in sorted(NAMES, key=len, reverse=True)) + ")"])
    + r")(?=[ \r]?(?:[.,;:!?)(\"]|\n|$))")


def _identifier(found: Column) -> Column:
    """The identifier of a sentence that ``KNOWN`` has found; null for general terms."""
    plain = F.trim(F.regexp_replace(F.lower(found), "[^a-z0-9]+", " "))
    exact = {normalised(s): i for s, i in SENTENCES.items() if FREE not in s} | {normalised(f"SPDX-License-Identifier: {n}"): n for n in NAMES}
    titles = {normalised(t): i for t, i in TITLES.items()}
    known = F.create_map(*[F.lit(x) for pair in exact.items() for x in pair])
    titled = F.create_map(*[F.lit(x) for pair in titles.items() for x in pair])
    free = F.lit(None).cast("string")
    for s, i in SENTENCES.items():
        if FREE in s:
            free = F.when(plain.rlike(f"^{_pattern(s, ' ', '.*')}$"), i).otherwise(free)
    return F.coalesce(F.try_element_at(known, plain), F.try_element_at(titled, F.regexp_replace(plain, f"^{_STATED}", "")), free)


def match_rules(identifiers: Column) -> Column:
    """Licences whose rules match a sequence of identifiers, in rule order; each match uses up its sentences."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {i} " for i in ids)).alias("ids"))
                      for name, ids in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    done = F.aggregate(rules, start, lambda a, r: F.when(
        F.contains(a["left"], r["ids"]),
        F.struct(F.replace(a["left"], r["ids"], F.lit(" | ")).alias("left"),
                 F.array_union(a["found"], F.array(r["name"])).alias("found"))).otherwise(a))
    return done["found"]


def find_licences(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``licences``, ``sentences`` (their identifiers) and ``n_unknown``.

    ``n_unknown`` counts sentences that speak of licences but are not known.  Null and empty texts have empty lists
    and 0.  Repeated rows stay repeated.
    """
    empty = F.array().cast("array<string>")
    cued = F.coalesce(F.col("text").rlike(CUE), F.lit(False))
    lines = F.regexp_replace(F.regexp_replace(F.concat(F.lit("\n"), "text"), r"[ \t]++", " "), _LINE_START, "\n")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(cued, lines).alias("lines"))
    found = F.regexp_extract_all("lines", F.lit(KNOWN), F.lit(1))
    others = F.split(F.regexp_replace("lines", KNOWN, "\n"), _SPLIT)
    read = read.select("doc_id", F.coalesce(F.filter(F.transform(found, _identifier), lambda i: i.isNotNull()), empty).alias("sentences"),
                       F.coalesce(F.size(F.filter(others, lambda s: s.rlike(CUE))), F.lit(0)).alias("n_unknown"))
    return read.select("doc_id", match_rules(F.col("sentences")).alias("licences"), F.array_distinct("sentences").alias("sentences"),
                       F.greatest("n_unknown", F.lit(0)).cast("long").alias("n_unknown"))
