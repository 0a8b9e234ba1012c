"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with "licence" spelled "license", and with each run of
non-alphanumeric characters collapsed to one space. Licences are named by their SPDX identifiers where available.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without any can be skipped.
LICENSE_KEYWORDS = """licens licenc copyright reserved permission redistribution acknowledgement endorse warrant later domain
    released distributed published available""".split()


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence from a sequence of sentence IDs. IDs ending in ``?`` are optional."""

    license: str
    category: str
    sentences: str


_GRANT_PATTERN = (
    r"(?:(?<!not |never |n t )(?:licensed|released|distributed|published|available)(?: to you)? under"
    r"(?: the terms of)?|spdx license identifier|^license)(?: the| an?)? "
)
_TERMS_REFERENCE_PATTERN = (
    r"(?:modify it under|subject to) the terms of the (?=(?:\w+ ){1,5}license)"
)
_VERSION_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_ATTRIBUTION_PATTERN = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_NO_CC_MODIFIER_PATTERN = rf"(?!(?:{_NC}|{_SA}|{_ND})\b)"

# Licences identified by a one-sentence notice, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        f"(?:gnu )?(?:affero general public|agpl){_VERSION_PATTERN}3",
    ),
    "GPL-2.0": ("copyleft", f"(?:gnu )?(?:general public|gpl){_VERSION_PATTERN}2"),
    "GPL-3.0": ("copyleft", f"(?:gnu )?(?:general public|gpl){_VERSION_PATTERN}3"),
    "LGPL-2.1": (
        "weak_copyleft",
        f"(?:gnu )?(?:lesser general public|lgpl){_VERSION_PATTERN}2 1",
    ),
    "LGPL-3.0": (
        "weak_copyleft",
        f"(?:gnu )?(?:lesser general public|lgpl){_VERSION_PATTERN}3",
    ),
    "EPL-2.0": ("weak_copyleft", f"(?:eclipse public|epl){_VERSION_PATTERN}2"),
    "MPL-2.0": ("weak_copyleft", f"(?:mozilla public|mpl){_VERSION_PATTERN}2"),
    "Apache-2.0": ("permissive", f"apache(?: software)?{_VERSION_PATTERN}2"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    "ISC": ("permissive", "isc"),
    "MIT": ("permissive", "mit"),
    "CC-BY": ("permissive", _ATTRIBUTION_PATTERN + _NO_CC_MODIFIER_PATTERN),
    "CC-BY-SA": ("copyleft", _ATTRIBUTION_PATTERN + _SA),
    "CC-BY-ND": ("restricted", _ATTRIBUTION_PATTERN + _ND),
    "CC-BY-NC": ("restricted", _ATTRIBUTION_PATTERN + _NC + _NO_CC_MODIFIER_PATTERN),
    "CC-BY-NC-SA": ("restricted", _ATTRIBUTION_PATTERN + _NC + _SA),
    "CC-BY-NC-ND": ("restricted", _ATTRIBUTION_PATTERN + _NC + _ND),
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    "Unlicense": ("public_domain", "unlicense"),
}
_CC_VERSIONS = "2.0", "2.5", "3.0", "4.0"

# Maps each sentence ID to a regex for its identifying phrase.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": "all rights reserved",
    **{
        f"notice:{name}": f"(?:{_GRANT_PATTERN}|{_TERMS_REFERENCE_PATTERN})(?:{pattern})"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    **{
        f"cc-version:{version}": rf"{_ATTRIBUTION_PATTERN}(?: [a-z]+){{0,5}} v?{version.replace('.', ' ')}"
        for version in _CC_VERSIONS
    },
    "or-later": r"any later version|\w*\d or later",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning .{1,80} must display the following acknowledgement",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "no-warranty": "provided as is without warranty|as is and any express or implied warranties",
    "unencumbered": "this is free and unencumbered software released",
    "public-domain": "(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
}


def _build_notice_rules() -> list[LicenseRule]:
    rules = []
    for name, (category, _) in _NAMED_LICENSES.items():
        notice = f"rights-reserved? notice:{name}"
        if "GPL" in name:
            rules += [
                LicenseRule(f"{name}-or-later", category, f"{notice} or-later"),
                LicenseRule(f"{name}-only", category, notice),
            ]
            continue
        if name.startswith("CC-BY"):
            rules += [
                LicenseRule(
                    f"{name}-{version}", category, f"{notice} cc-version:{version}"
                )
                for version in _CC_VERSIONS
            ]
        rules.append(LicenseRule(name, category, notice))
    return rules


_BSD_BASE_SENTENCES = "rights-reserved? bsd-permission bsd-source bsd-binary"

# Rules apply in order and consume the sentences they match. Longer licence variants must therefore come first, and
# "all rights reserved" only matches on its own if no grant follows it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_SENTENCES} bsd-advertising bsd-endorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_SENTENCES} bsd-endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_SENTENCES),
    LicenseRule("MIT", "permissive", "rights-reserved? mit-permission mit-condition"),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-permission no-warranty"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-permission"),
    *_build_notice_rules(),
    LicenseRule("Unlicense", "public_domain", "unencumbered public-domain"),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
