"""Finding licence texts and notices inside documents.

Documents and templates are compared as lower-case words without punctuation, by the Dice coefficient of
their word bigrams. A passage can only reach the threshold if its length is within bounds that follow from
the template's length; templates with too few bigrams in a document are pruned before any comparison.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame

WORD = re.compile(rb"[a-z0-9]+")

# Licence notices and permission texts, as their stewards publish them. Related licences and versions all need
# a template, so that the best Dice tells them apart. Of long licences the opening stands for the full text.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "0BSD-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
        TO THIS SOFTWARE""",
    "BSD-text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "BSD-2-Clause-text": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS""",
    "BSD-3-Clause-text": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
        CONTRIBUTORS AS IS""",
    "Zlib-text": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The
        origin of this software must not be misrepresented; you must not claim that you wrote the original
        software.""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-text": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "Apache-2.0-opening": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND
        CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "MPL-2.0-opening": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or
        legal entity that creates, contributes to the creation of, or owns Covered Software.""",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC0-1.0-text": """To the extent possible under law, the author has waived all copyright and related or neighboring
        rights to this work.""",
    "CC0-1.0-opening": """Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM
        AND DOES NOT PROVIDE LEGAL SERVICES.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

for _id, _name in {"BSD": "BSD", "ISC": "ISC", "Zlib": "zlib", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause",
                   "GPL-2.0": "GPLv2", "GPL-3.0": "GPLv3", "LGPL-2.1": "LGPLv2.1", "LGPL-3.0": "LGPLv3", "AGPL-3.0": "AGPLv3"}.items():
    TEMPLATES[f"{_id}-named"] = f"Released under the {_name} License."

# By family: its name, and each version with the date in the title of its full text.
GNU = {
    "GPL": ("General Public License", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    "AGPL": ("Affero General Public License", {"3": "19 November 2007"}),
    "GFDL": ("Free Documentation License", {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"}),
}
VERBS = ("licensed", "released", "distributed")
for _short, (_name, _versions) in GNU.items():
    for _verb in VERBS:
        TEMPLATES[f"{_short}-{_verb}"] = f"program is {_verb} under the GNU {_name}."
    for _version, _date in _versions.items():
        _id = f"{_short}-{_version}" + ".0" * ("." not in _version)
        TEMPLATES[_id] = f"This work is licensed under the GNU {_name}, version {_version}."
        for _verb in VERBS:
            TEMPLATES[f"{_id}-{_verb}"] = f"program is {_verb} under the GNU {_name}, version {_version}."
        TEMPLATES[f"{_id}-opening"] = f"""GNU {_name} Version {_version}, {_date} Copyright (C) Free Software Foundation, Inc.
            Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
            allowed."""
        TEMPLATES[f"{_id}-text"] = f"""Permission is granted to copy, distribute and/or modify this document under the terms
            of the GNU {_name}, Version {_version} or any later version published by the Free Software Foundation""" \
            if _short == "GFDL" else f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU {_name} as published by the Free Software Foundation, either version {_version} of the License,
            or (at your option) any later version."""

for _family, _short, _versions in (("Eclipse Public License", "EPL", ("1.0", "2.0")), ("Mozilla Public License", "MPL", ("1.1", "2.0")),
                                   ("European Union Public Licence", "EUPL", ("1.1", "1.2"))):
    for _version in _versions:
        for _verb in VERBS:
            TEMPLATES[f"{_short}-{_version}-{_verb}"] = f"program is {_verb} under the {_family}, version {_version}."
        TEMPLATES[f"{_short}-{_version}-plain"] = f"is released under the {_family} {_version}."
        if _short == "EPL":
            TEMPLATES[f"EPL-{_version}-text"] = f"""This program and the accompanying materials are made available under the
                terms of the Eclipse Public License v{_version} which accompanies this distribution"""
            TEMPLATES[f"EPL-{_version}-opening"] = f"""Eclipse Public License - v {_version} THE ACCOMPANYING PROGRAM IS PROVIDED
                UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")."""

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _name in CREATIVE_COMMONS.items():
    for _version, _scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        _id = f"CC-{_short}-{_version}"
        TEMPLATES[_id] = f"Licensed under CC {_short} {_version}."
        TEMPLATES[f"{_id}-text"] = f"is licensed under a Creative Commons {_name} {_version} {_scope} License."
    TEMPLATES[f"CC-{_short}-4.0-opening"] = f"""By exercising the Licensed Rights (defined below), You accept and agree to be
        bound by the terms and conditions of this Creative Commons {_name} 4.0 International Public License"""

FORMS = re.compile("-(text|opening|licensed|released|distributed|plain|named|title|tag|field)$")


def license_of(template: str) -> str:
    """The licence that a template stands for: its name without the form of the notice."""
    return FORMS.sub("", template)


# Titles, tags and fields as they stand in readme files, package data and file headers.
WHOLE = ("-title", "-tag", "-field")
TEMPLATES["MIT-title"] = "The MIT License (MIT)"
TEMPLATES["Apache-2.0-plain"] = "Licensed under the Apache License 2.0."
for _id, _name in {"MIT": "MIT License", "Apache-2.0": "Apache 2.0", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause",
                   "GPL-2.0": "GPL v2", "GPL-3.0": "GPL v3", "MPL-2.0": "MPL 2.0"}.items():
    TEMPLATES[f"{_id}-field"] = f"License: {_name}"
for _id in sorted({license_of(name) for name in TEMPLATES} - {"BSD", *GNU}):
    TEMPLATES[f"{_id}-tag"] = f"SPDX-License-Identifier: {_id}"


def bigrams(text: str) -> list[tuple[bytes, bytes]]:
    words = WORD.findall(text.encode().lower())
    return list(zip(words, words[1:]))


class LicenseMatcher:
    def __init__(self, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8):
        self.threshold = threshold
        self.templates = {name: Counter(bigrams(text)) for name, text in templates.items()}
        self.holders = defaultdict(list)
        for name, grams in self.templates.items():
            for g in grams:
                self.holders[g].append(name)

    def passages(self, found: list[tuple[int, tuple]], name: str) -> Iterator[tuple[float, int, int, str]]:
        """(-Dice, first bigram, last bigram, name) of every passage that reaches the threshold and starts and
        ends in one of the template's bigrams. With n and m bigrams, 2 * min(n, m) / (n + m) bounds the Dice.
        A title, tag or field is too short to tell licences apart if a word differs, so all its bigrams must be there."""
        grams = self.templates[name]
        n = grams.total()
        needed = n if name.endswith(WHOLE) else 0
        # The small change keeps rounding from raising a whole number to the next.
        low = math.ceil(n * self.threshold / (2 - self.threshold) - 1e-9)
        high = n * (2 - self.threshold) / self.threshold
        if len(found) < low:
            return
        for i, (first, _) in enumerate(found[:len(found) - max(low, 1) + 1]):
            if found[i + max(low, 1) - 1][0] - first >= high:
                continue  # too few of the template's bigrams within reach
            left, shared = dict(grams), 0
            for j in range(i, len(found)):
                last, g = found[j]
                size = last - first + 1
                if size > high:
                    break
                if left[g]:
                    left[g] -= 1
                    shared += 1
                dice = 2 * shared / (n + size)
                if size >= low and shared >= needed and dice >= self.threshold:
                    yield -dice, first, last, name

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(template, Dice, start, end) in code points, by position. Of passages that overlap the best stays;
        between equals the first, then the longest, then the first template by name."""
        grams = bigrams(text) if text else []
        hits = defaultdict(list)
        for i, g in enumerate(grams):
            if g in self.holders:
                for name in self.holders[g]:
                    hits[name].append((i, g))
        best = sorted((p for name, found in hits.items() for p in self.passages(found, name)),
                      key=lambda p: (p[0], p[1], -p[2], p[3]))
        if not best:
            return []
        # Outside ASCII no byte is a letter or digit here, so words have the same order in the text itself.
        at = [m.span() for m in re.finditer("[A-Za-z0-9]+", text)]
        taken, out = bytearray(len(at)), []
        for dice, first, last, name in best:
            if not any(taken[first:last + 2]):
                taken[first:last + 2] = b"\1" * (last + 2 - first)
                out.append((name, -dice, at[first][0], at[last + 1][1]))
        return sorted(out, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """doc_id, license, template, dice, start, end: one row for each licence passage in a whole text of ``docs``.

    ``template`` names the wording that was found, ``license`` the licence it stands for.
    Offsets count code points, the end is exclusive. Texts without one (null and empty ones too) give no row.
    Repeated rows give repeated results. Other columns are neither read nor kept.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        match = LicenseMatcher(templates, threshold)
        for batch in batches:
            yield pd.DataFrame([(i, license_of(name), name, *found) for i, text in zip(batch["doc_id"], batch["text"])
                                for name, *found in match(text)], columns=["doc_id", "license", "template", "dice", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, license string, template string, dice double, start long, end long")
