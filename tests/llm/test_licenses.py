import random
import re

from tests.llm.corpus import (
    assert_columns_preserved,
    create_numbered_text_df,
    random_text,
    create_text_df,
    add_conflicting_columns,
)
from trisketch.llm.license_rules import LICENSE_NAME_PATTERNS, SENTENCE_PATTERNS
from trisketch.llm.licenses import LicenseCatalog, scan_licenses

# The copyright holder is fictional.
BSD_NOTICE = """/* Copyright (c) 2020 Example Makers. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = " * 3. The maker's name may not be used to endorse or promote\n * products derived from this software."
GPL_NOTICE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""

LICENSES_BY_NOTICE = {
    BSD_NOTICE: ["BSD-2-Clause"],
    BSD_NOTICE + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    ENDORSEMENT_CLAUSE + "\n" + BSD_NOTICE: ["BSD-2-Clause"],
    GPL_NOTICE: ["GPL-3.0-or-later"],
    MIT + "\nReleased under the MIT License.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GNU Lesser General Public Licence v2.1+": [
        "LGPL-2.1-or-later"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license.": [
        "CC-BY-NC-SA-4.0"
    ],
    "Licensed under CC BY-NC 4.0\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0": [
        "Apache-2.0",
        "CC-BY-NC-4.0",
    ],
    "This file is subject to the terms of the MPL 2.0.": ["MPL-2.0"],
    "This file is subject to the terms of the GNU GPL v3.": ["GPL-3.0-only"],
    "This is free and unencumbered software. It is released into the public domain.": [
        "Unlicense"
    ],
    "Some prose.\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "It was published under Mitchell's name, and compares the Apache License 2.0 with others.": [],
    "SPDX-License-Identifier: Apache-2.0 AND CC-BY-NC-4.0": [
        "Apache-2.0",
        "CC-BY-NC-4.0",
    ],
    "SPDX-License-Identifier: MIT OR GPL-3.0-only": ["GPL-3.0-only", "MIT"],
    "SPDX-License-Identifier: (Zlib AND GPL-2.0+ WITH Linux-syscall-note) OR MIT-0 OR MIT\nthis or isc": [
        "GPL-2.0-or-later",
        "MIT",
        "MIT-0",
    ],
    "Licensed under the MIT License or the Apache License 2.0, at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "This isn't licensed under the MIT License.": [],
    "This program is licensed under version 3 of the GNU General Public License.": [
        "GPL-3.0-only"
    ],
    "You may combine it with a work licensed under version 3 of the GNU Affero General Public License.": [],
    "License: MIT": ["MIT"],
    '{"name": "demo", "license": "(ISC OR 0BSD)"}': ["0BSD", "ISC"],
    "   GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\nIts terms follow.": [
        "LGPL-3.0-only"
    ],
    "How to Apply These Terms to Your New Programs\n\n" + GPL_NOTICE: ["GPL-3.0-only"],
    "All rights reserved. Use of this source code is governed by a BSD-style license.": [
        "LicenseRef-BSD-Style"
    ],
    "All rights reserved. See the Example Community License for your rights.": [],
    "The contents of this file are subject to the Mozilla Public License\nVersion 1.1.": [
        "MPL-1.1"
    ],
    "GNU Free Documentation License\n  Version 1.2, November 2002\n\nIts terms follow.": [
        "GFDL-1.2-only"
    ],
    "The intent of this document is to state the conditions under which a\nPackage may be copied.": [
        "Artistic-1.0"
    ],
    "Available under the Artistic License or the GNU GPL, version 1 or later.": [
        "Artistic-1.0",
        "GPL-1.0-or-later",
    ],
    "Licensed under the Elastic License 2.0 and the Server Side Public License, v 1.": [
        "Elastic-2.0",
        "SSPL-1.0",
    ],
    "Licensed under MIT and the PolyForm Noncommercial License 1.0.0.": [
        "MIT",
        "PolyForm-Noncommercial-1.0.0",
    ],
    "Published under a Creative Commons Attribution-NonCommercial 2.5 license.": [
        "CC-BY-NC-2.5"
    ],
    "This file is not subject to the Business Source License.": [],
    "The author took some artistic license with the dates.": [],
    **{
        f"// SPDX-License-Identifier: {name}\ncode": [name]
        for name in LICENSE_NAME_PATTERNS
    },
}
GNU_TITLES = [
    *(
        ("", "3, 29 June 2007"),
        ("", "2, June 1991"),
        ("", "1, February 1989"),
        ("Affero", "3, 19 November 2007"),
    ),
    *(
        ("Lesser", "3, 29 June 2007"),
        ("Lesser", "2.1, February 1999"),
        ("Library", "2, June 1991"),
    ),
]
LICENSE_ALIASES = {
    **{name: name for name in LICENSE_NAME_PATTERNS},
    "the MIT License": "MIT",
    "the Apache Licence, Version 2.0": "Apache-2.0",
    "version 2 of the GNU General Public License": "GPL-2.0-only",
    "the GNU Lesser General Public License v2.1 or later": "LGPL-2.1-or-later",
    "GPLv3+": "GPL-3.0-or-later",
    "the simplified BSD license": "BSD-2-Clause",
    "a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
}
GRANT_PREFIXES = [
    "is licensed under",
    "is dual-licensed under either",
    "is governed by",
    "is available under the terms of",
]
NON_GRANT_PREFIXES = [
    "isn't licensed under",
    "is not governed by",
    "is no longer available under",
    "compares",
]


def plain_scan(text):
    licenses = set()
    for sentence in " ".join(text.replace("#", " ").split()).split(". "):
        if any(prefix in sentence for prefix in GRANT_PREFIXES):
            alias_pattern = "|".join(
                map(re.escape, sorted(LICENSE_ALIASES, key=len, reverse=True))
            )
            licenses.update(
                map(LICENSE_ALIASES.get, re.findall(alias_pattern, sentence))
            )
    return sorted(licenses)


def test_generated_notices_match_reference_scanner(spark):
    rng = random.Random(1)

    def random_sentence():
        first, *others = rng.sample(sorted(LICENSE_ALIASES), rng.randint(1, 4))
        joined_aliases = first + "".join(
            rng.choice([", ", " or ", " and ", ", or under ", " and/or "]) + alias
            for alias in others
        )
        return f"{random_text(rng, 3)} {rng.choice(GRANT_PREFIXES + NON_GRANT_PREFIXES)} {joined_aliases}."

    notices = (
        " ".join(random_sentence() for _ in range(rng.randint(1, 3))).split()
        for _ in range(400)
    )
    texts = [
        "".join(word + rng.choice(["\n# ", *" " * 9]) for word in words)
        for words in notices
    ]
    assert [
        row.licenses
        for row in scan_licenses(create_numbered_text_df(spark, texts)).collect()
    ] == list(map(plain_scan, texts))


def test_detects_license_notices_and_ignores_mentions(spark):
    assert {
        row.text: row.licenses
        for row in scan_licenses(
            create_numbered_text_df(spark, LICENSES_BY_NOTICE)
        ).collect()
    } == LICENSES_BY_NOTICE


def test_keyword_prefilter_passes_all_known_patterns(spark):
    verbs = (
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
    )
    prefixes = [
        f"{verb} under" for verb in (*verbs, "Modify it", "Modify this document")
    ]
    prefixes += ["Subject to the terms of", "SPDX-License-Identifier:"]
    texts = [
        *(f"{prefix} {name}" for prefix in prefixes for name in LICENSE_NAME_PATTERNS),
        *(
            pattern
            for name, pattern in SENTENCE_PATTERNS.items()
            if "(" not in pattern and not name.startswith("title")
        ),
        *(
            f"GNU {variant} General Public License, Version {version}"
            for variant, version in GNU_TITLES
        ),
        "GNU Free Documentation License, Version 1.3, 3 November 2008",
        "GNU Free Documentation License, Version 1.2, November 2002",
        "Apache License, Version 2.0, January 2004",
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "How to Apply These Terms to Your New Libraries",
        "How to use this License for your documents",
        *(
            f"{prefix} the public domain"
            for prefix in (
                "Dedicated to",
                "Placed in",
                "Released into",
                "This work is in",
            )
        ),
        "Copyright 2020",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "Without any warranty",
        "Any express or implied warranties",
        "Disclaims all warranties",
    ]
    with_prefilter, without_prefilter = (
        scan_licenses(create_numbered_text_df(spark, texts), catalog).collect()
        for catalog in (LicenseCatalog(), LicenseCatalog(keywords=[""]))
    )
    assert {name for row in without_prefilter for name in row.license_sentences} == set(
        SENTENCE_PATTERNS
    )
    assert with_prefilter == without_prefilter


def test_lists_sentences_in_order_and_labels_unmatched_as_unknown(spark):
    sentence_labels = (
        scan_licenses(
            create_numbered_text_df(spark, [BSD_NOTICE + "Ask us for another licence."])
        )
        .first()
        .license_sentences
    )
    assert sentence_labels == [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "unknown",
    ]


def test_supports_custom_catalog(spark):
    sentence_patterns = {"share": "share it freely", "ask": "share it only if asked"}
    rules = [("Both", ["share", "ask"]), ("Free", ["share"])]
    catalog = LicenseCatalog(
        sentence_patterns, rules, fallback_rules=[], equivalents=[], keywords=["share"]
    )
    texts = [
        "Share it freely. Share it only if asked.",
        "Share it only if asked. Share it freely.",
    ]
    assert [
        row.licenses
        for row in scan_licenses(
            create_numbered_text_df(spark, texts), catalog
        ).collect()
    ] == [["Both"], ["Free"]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = (
        random_text(random.Random(1), 100_000) + ". Released under the MIT License."
    )
    rows = [(1, None), (None, ""), (2, long_text), (2, long_text)]
    scanned_df = scan_licenses(
        add_conflicting_columns(create_text_df(spark, rows), "sentences", "licenses")
    )
    assert (
        scanned_df.select("licenses", "license_sentences").collect()
        == [([], [])] * 2 + [(["MIT"], ["grant:MIT"])] * 2
    )
    assert_columns_preserved(scanned_df, "sentences")
    assert scan_licenses(create_numbered_text_df(spark, [])).collect() == []
