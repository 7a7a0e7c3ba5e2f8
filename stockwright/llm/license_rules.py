"""Licence detection rules: patterns for known sentences, and the sentence sequences that identify each licence.

Sentence patterns match normalised text: lower case, with each run of non-alphanumeric characters replaced by
one space, and with "licence" spelled "license". For example, version 2.0 becomes "2 0".
"""

from dataclasses import dataclass

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of consecutive sentence IDs that identifies a licence. An ID ending in ``?`` is optional.

    A ``fallback`` rule applies only if no other rule matches the text.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


_GRANT_PATTERN = (
    r"(?<!not |never |no longer )"
    r"(?:(?:licensed|released|distributed|published|provided|available|modify it|covered) (?:to you )?under|"
    r"governed by|subject to|spdx license identifier|^license) "
    r"(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )?"
_CREATIVE_COMMONS_PATTERN = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL_PATTERN = r" (?:nc|non ?commercial)"
_SHARE_ALIKE_PATTERN = r" (?:sa|share ?alike)"
_NO_DERIVATIVES_PATTERN = r" (?:nd|no ?deriv(?:ative)?s)"

# Licences that a single sentence can grant by name, as (SPDX identifier, category, name pattern).
# A name that is a prefix of another must come after the longer one.
_LICENSE_NAME_PATTERNS = (
    (
        "AGPL-3.0",
        "copyleft",
        rf"(?:gnu )?(?:affero general public license|agpl){_VERSION_PATTERN}3",
    ),
    (
        "LGPL-3.0",
        "weak_copyleft",
        rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PATTERN}3",
    ),
    (
        "LGPL-2.1",
        "weak_copyleft",
        rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PATTERN}2 1",
    ),
    (
        "GPL-3.0",
        "copyleft",
        rf"(?:gnu )?(?:general public license|gpl){_VERSION_PATTERN}3",
    ),
    (
        "GPL-2.0",
        "copyleft",
        rf"(?:gnu )?(?:general public license|gpl){_VERSION_PATTERN}2",
    ),
    ("GPL-1.0-or-later", "copyleft", r"(?:gnu )?(?:general public license|gpl)"),
    (
        "GFDL-1.3",
        "copyleft",
        rf"(?:gnu free documentation license|gfdl){_VERSION_PATTERN}1 3",
    ),
    ("MPL-2.0", "weak_copyleft", rf"(?:mozilla public license|mpl){_VERSION_PATTERN}2"),
    ("EPL-2.0", "weak_copyleft", rf"(?:eclipse public license|epl){_VERSION_PATTERN}2"),
    ("EPL-1.0", "weak_copyleft", rf"(?:eclipse public license|epl){_VERSION_PATTERN}1"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_VERSION_PATTERN}2"),
    ("MIT", "permissive", r"mit(?: license| style|$)"),
    ("ISC", "permissive", r"isc(?: license|$)"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1 0)"),
    (
        "CC-BY-NC-SA",
        "non_commercial",
        _CREATIVE_COMMONS_PATTERN + _NON_COMMERCIAL_PATTERN + _SHARE_ALIKE_PATTERN,
    ),
    (
        "CC-BY-NC-ND",
        "non_commercial",
        _CREATIVE_COMMONS_PATTERN + _NON_COMMERCIAL_PATTERN + _NO_DERIVATIVES_PATTERN,
    ),
    ("CC-BY-NC", "non_commercial", _CREATIVE_COMMONS_PATTERN + _NON_COMMERCIAL_PATTERN),
    ("CC-BY-ND", "no_derivatives", _CREATIVE_COMMONS_PATTERN + _NO_DERIVATIVES_PATTERN),
    ("CC-BY-SA", "copyleft", _CREATIVE_COMMONS_PATTERN + _SHARE_ALIKE_PATTERN),
    ("CC-BY", "permissive", _CREATIVE_COMMONS_PATTERN),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# The distinctive phrase of each known sentence, taken from the licence texts.
# If two patterns match at the same position, the one listed first takes precedence.
SENTENCE_PATTERNS = {
    "gpl_permission": _GRANT_PATTERN
    + r"gnu general public license as published by the free software foundation$",
    "lgpl_permission": _GRANT_PATTERN
    + r"gnu lesser general public license as published by the free software foundation$",
    **{
        f"grants_{name}": _GRANT_PATTERN + name_pattern
        for name, _, name_pattern in _LICENSE_NAME_PATTERNS
    },
    "grants_other": r"(?<!not |never |no longer )(?:licensed under|spdx license identifier)",
    "either_version_2_1": r"^either version 2 1",
    "either_version_2": r"^either version 2",
    "either_version_3": r"^either version 3",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_altered": r"altered source versions must be plainly marked as such",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?:released into|dedicated to|placed in(?:to)?) the public domain",
    "as_is": r"software is provided (?:by (?:\w+ ){1,8})?as is",
    "all_rights_reserved": r"all rights reserved",
}

# Prefilter: every known sentence has a word that starts with one of these. Other sentences are skipped.
KEYWORDS = "licen under governed subject version permission redistribution software domain reserved".split()

# Rules consume the sentences they match, so a longer licence must come before one that it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is?"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_condition as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_permission as_is"),
    LicenseRule(
        "Zlib", "permissive", "as_is? zlib_permission zlib_origin zlib_altered"
    ),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_permission either_version_3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_permission either_version_2"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "gpl_permission"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl_permission either_version_3"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl_permission either_version_2_1?"),
    *(
        LicenseRule(name, category, f"grants_{name}")
        for name, category, _ in _LICENSE_NAME_PATTERNS
    ),
    LicenseRule("public-domain", "public_domain", "public_domain"),
    *(
        LicenseRule("unknown", "unknown", sentence_id)
        for sentence_id in ("grants_other", "bsd_permission", "mit_permission")
    ),
    LicenseRule(
        "all-rights-reserved", "proprietary", "all_rights_reserved", fallback=True
    ),
)
