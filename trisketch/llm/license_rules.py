"""Sentence patterns for license notices, and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase words and numbers separated by single spaces.
"""

# Marks a label-style grant. It is also inserted before each subsequent license in a list, so that every license
# is matched as a separate sentence.
LICENSE_LABEL = "license identifier"

# Replacements that depend on punctuation, applied in order before punctuation is stripped.
SYMBOL_REPLACEMENTS = (
    (r"(?<=\d)\+", "-or-later"),
    (r"n['\u2019]t\b", " not"),
    (r"((?:licen[cs]e-identifier:|\G(?!^)).*?) (?:and|or) ", f"$1 {LICENSE_LABEL} "),
    (r"\blicen[cs]es?[\"'*]* *[:=]", f"{LICENSE_LABEL} "),
)

# Replacements that normalize equivalent spellings, applied in order after punctuation is stripped.
_SPELLING_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"\b(a?gpl|lgpl|mpl|epl)v?(\d)", "$1 $2"),
    (
        r"\bversion (\d(?: \d)?(?: or later)?) of the ((?:gnu )?[al]?gpl|(?:\w+ ){1,4}?license)\b",
        "the $2 $1",
    ),
    (r"\b(?:version |ver |v ?)(\d)", "$1"),
    (r"\baffero general public license", "agpl"),
    (r"\b(?:lesser|library) general public license", "lgpl"),
    (r"\bgeneral public license", "gpl"),
    (r"\bfree documentation license", "gfdl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcommon development and distribution license(?: cddl)?", "cddl"),
    (r"\beuropean union public license(?: eupl)?", "eupl"),
    (r"\bcreative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative works|atives|s)", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
)

# Lowercase keywords used as a prefilter. Every known sentence contains at least one.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "under",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "advertising",
    "domain",
    "subject",
    "governed",
    "apply",
    "unencumbered",
)

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!not been )(?<!never )(?<!no longer )(?<!with a work )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it|modify this document) under"
    rf"|subject to|governed by)|{LICENSE_LABEL})"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)?(?: gnu)? "
)
_OR_LATER_PATTERN = r"(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later"

# Patterns for the license name in a grant sentence, keyed by SPDX identifier. If two match at the same position,
# the earlier entry wins, so more specific patterns must come first.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": r"apache(?: software)?(?: license)? 2",
    "MIT-0": r"mit (?:0|no attribution)",
    "MIT": r"mit",
    "ISC": r"isc",
    "0BSD": r"0bsd",
    "BSD-4-Clause": r"(?:bsd 4 clause|(?:4 clause|original) bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "LicenseRef-BSD-Style": r"(?:licenseref )?bsd",
    "AGPL-3.0-or-later": rf"agpl 3{_OR_LATER_PATTERN}",
    "AGPL-3.0-only": r"agpl 3",
    "LGPL-3.0-or-later": rf"lgpl 3{_OR_LATER_PATTERN}",
    "LGPL-3.0-only": r"lgpl 3",
    "LGPL-2.1-or-later": rf"lgpl 2 1{_OR_LATER_PATTERN}",
    "LGPL-2.1-only": r"lgpl 2 1",
    "LGPL-2.0-or-later": rf"lgpl 2{_OR_LATER_PATTERN}",
    "LGPL-2.0-only": r"lgpl 2",
    "GPL-3.0-or-later": rf"gpl 3{_OR_LATER_PATTERN}",
    "GPL-3.0-only": r"gpl 3",
    "GPL-2.0-or-later": rf"gpl 2{_OR_LATER_PATTERN}",
    "GPL-2.0-only": r"gpl 2",
    "GPL-1.0-only": rf"gpl 1(?!{_OR_LATER_PATTERN})",
    "GPL-1.0-or-later": r"gpl",
    "GFDL-1.3-or-later": rf"gfdl 1 3{_OR_LATER_PATTERN}",
    "GFDL-1.3-only": r"gfdl 1 3",
    "GFDL-1.2-or-later": rf"gfdl 1 2{_OR_LATER_PATTERN}",
    "GFDL-1.2-only": r"gfdl 1 2",
    "MPL-2.0": r"mpl 2",
    "MPL-1.1": r"mpl 1 1",
    "EPL-2.0": r"epl 2",
    "EPL-1.0": r"epl 1",
    "CDDL-1.1": r"cddl 1 1",
    "CDDL-1.0": r"cddl 1 0",
    "EUPL-1.2": r"eupl 1 2",
    "EUPL-1.1": r"eupl 1 1",
    "Artistic-2.0": r"artistic(?: license)? 2",
    "Artistic-1.0": r"artistic (?:license|1)",
    "SSPL-1.0": r"(?:server side public license|sspl)",
    "BUSL-1.1": r"(?:business source license|busl)",
    "Elastic-2.0": r"elastic(?: license)? 2",
    "PolyForm-Noncommercial-1.0.0": r"polyform nc",
    "BSL-1.0": r"(?:boost software license|bsl 1 0)",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"(?:cc )?cc ?(?:0|zero)",
    **{
        f"CC-{terms}-{major}.{minor}": f"cc {terms.lower().replace('-', ' ')}(?: license)? {major} {minor}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for major, minor in ((4, 0), (3, 0), (2, 5), (2, 0))
    },
}

# Patterns for parsing license lists: a name, its optional suffix, and the connecting words before the next name.
_NAME_PATTERN = rf"(?>(?:{'|'.join(LICENSE_NAME_PATTERNS.values())})\b)"
_NAME_SUFFIX_PATTERN = r"(?: (?:\d+|only|or later|version|licenses?|style|international|with(?: \w+){1,3} exception)\b){0,8}+"
_NAME_PREFIX_PATTERN = r"(?: (?:and|or|alternatively|at your (?:option|choice)|under|the terms of|the|an?|gnu)\b){0,8}+"
PHRASE_REPLACEMENTS = (
    *_SPELLING_REPLACEMENTS,
    (
        rf"((?:\b{_GRANT_PATTERN}|\G(?!^)){_NAME_PATTERN}{_NAME_SUFFIX_PATTERN}){_NAME_PREFIX_PATTERN} (?={_NAME_PATTERN})",
        f"$1 {LICENSE_LABEL} ",
    ),
)

# Patterns for the titles of full license texts.
TITLE_PATTERNS = {
    "AGPL-3.0-only": r"agpl 3 19 november 2007",
    "LGPL-3.0-only": r"lgpl 3 29 june 2007",
    "LGPL-2.1-only": r"lgpl 2 1 february 1999",
    "LGPL-2.0-only": r"lgpl 2 june 1991",
    "GPL-3.0-only": r"gpl 3 29 june 2007",
    "GPL-2.0-only": r"gpl 2 june 1991",
    "GPL-1.0-only": r"gpl 1 february 1989",
    "GFDL-1.3-only": r"gfdl 1 3 3 november 2008",
    "GFDL-1.2-only": r"gfdl 1 2 november 2002",
    "Apache-2.0": r"apache license 2 0 january 2004",
    "BSL-1.0": r"boost software license 1 0 august 17th 2003",
}

SENTENCE_PATTERNS = {
    **{
        f"title:{license_id}": pattern for license_id, pattern in TITLE_PATTERNS.items()
    },
    "sample-notice": r"(?:how to apply these terms to your new|how to use this license for your documents)",
    **{
        f"grant:{license_id}": _GRANT_PATTERN + pattern
        for license_id, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": r"all rights reserved",
    "public-domain": r"(?<!not )(?:dedicated to|placed in|released into|(?:work|file|text) is in) the public domain",
    "unencumbered": r"this is free and unencumbered software",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc-notice": r"the above copyright notice and this permission notice appear in all copies",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "artistic-intent": r"the intent of this document is to state the conditions under which a package may be copied",
    "no-warranty": r"(?:without (?:any )?warrant(?:y|ies)|any express or implied warranties|disclaims all warranties)",
}

# Each rule pairs a license with the consecutive sentence IDs that identify it. Rules are applied in order, and each
# consumes the sentences it matches, so later rules cannot reuse them.
RULES = (
    (
        "BSD-4-Clause",
        (
            "bsd-permission",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-endorsement",
        ),
    ),
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("BSD-1-Clause", ("bsd-permission", "bsd-source")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT-0", ("mit-permission", "no-warranty")),
    ("MIT", ("mit-permission",)),
    ("ISC", ("isc-permission", "isc-notice")),
    ("0BSD", ("isc-permission",)),
    ("Artistic-1.0", ("artistic-intent",)),
    ("Unlicense", ("unencumbered", "public-domain")),
    ("LicenseRef-Public-Domain", ("public-domain",)),
    # Full license texts end with a sample notice that mentions later versions. Don't treat it as an "or later" grant.
    *(
        (spdx_id, ("sample-notice", f"grant:{spdx_id.replace('only', 'or-later')}"))
        for spdx_id in TITLE_PATTERNS
        if "only" in spdx_id
    ),
    *((spdx_id, (f"title:{spdx_id}",)) for spdx_id in TITLE_PATTERNS),
    *((spdx_id, (f"grant:{spdx_id}",)) for spdx_id in LICENSE_NAME_PATTERNS),
)

# Many open licenses start with "all rights reserved", so these rules apply only if no other license is mentioned.
FALLBACK_RULES = (("LicenseRef-All-Rights-Reserved", ("rights-reserved",)),)
