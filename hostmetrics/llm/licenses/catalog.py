"""Catalog of known licenses, their restrictiveness, and the notice phrases that identify them."""

import re
from itertools import product

# License categories, from least to most restrictive. "restricted" forbids commercial use or derivative works.
TERMS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# License families, as lowercase SPDX identifiers without the version.
_FAMILIES_BY_TERMS = {
    "public_domain": "0bsd cc0 mit-0 pddl public-domain unlicense wtfpl",
    "permissive": """afl apache artistic bsd bsd-2-clause bsd-3-clause bsd-4-clause bsl cc-by isc mit ms-pl ncsa odc-by
        postgresql psf python upl x11 zlib""",
    "weak_copyleft": "cddl cpl epl lgpl mpl ms-rl ofl",
    "copyleft": "agpl cc-by-sa eupl gfdl gpl odbl osl",
    "restricted": "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd elastic sspl",
    "proprietary": f"{ALL_RIGHTS_RESERVED} proprietary unlicensed",
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, families in _FAMILIES_BY_TERMS.items()
    for family in families.split()
}

# Phrases that identify a license on their own. All phrases in this module are lowercase with no punctuation.
_LABELS_BY_PHRASE = {
    "under the mit license": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "zlib license": "zlib",
    "bsd license": "bsd",
    "bsd style license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "2 clause bsd license": "bsd-2-clause",
    "bsd 2 clause": "bsd-2-clause",
    "3 clause bsd license": "bsd-3-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": ALL_RIGHTS_RESERVED,
    "alle rechte vorbehalten": ALL_RIGHTS_RESERVED,
    "todos los derechos reservados": ALL_RIGHTS_RESERVED,
    "tous droits réservés": ALL_RIGHTS_RESERVED,
    "proprietary and confidential": "proprietary",
}
# Versioned license families, mapped to their full names and known versions.
_VERSIONED_LICENSES = {
    "agpl": (["affero general public license"], "1 3"),
    "apache": (["apache license", "apache software license"], "1.1 2"),
    "artistic": (["the perl artistic license"], "1 2"),
    "bsl": (["boost software license"], "1"),
    "cddl": (["common development and distribution license"], "1 1.1"),
    "epl": (["eclipse public license"], "1 2"),
    "eupl": (["european union public license"], "1.1 1.2"),
    "gfdl": (["gnu free documentation license"], "1.1 1.2 1.3"),
    "gpl": (["gnu general public license", "gnu gpl"], "1 2 3"),
    "lgpl": (
        ["lesser general public license", "library general public license", "gnu lgpl"],
        "2 2.1 3",
    ),
    "mpl": (["mozilla public license"], "1.1 2"),
    "odbl": (["open database license"], "1"),
    "ofl": (["open font license"], "1.1"),
}
_FSF_PHRASE = "as published by the free software foundation"
_VERSION_PREFIXES = (
    "",
    "v",
    "v ",
    "version ",
    f"{_FSF_PHRASE} version ",
    f"{_FSF_PHRASE} either version ",
)
# Optional Creative Commons clauses on top of attribution, with their spelling variants.
_CC_COMMERCIAL_CLAUSES = {"": [""], "nc": ["noncommercial", "non commercial"]}
_CC_DERIVATIVE_CLAUSES = {
    "": [""],
    "sa": ["sharealike", "share alike"],
    "nd": ["noderivatives", "no derivatives", "noderivs"],
}

_IDENTIFIER = re.compile(r"(.*?)(?:-?v?([1-9](?:\.\d+)?))?(?:-only|-or-later|\+)?")


def get_license_label(identifier: str) -> str:
    """Normalize an identifier, e.g. ``GPL-3.0-or-later`` or ``GPLv3`` to ``gpl-3``. Drop Creative Commons versions."""
    family, version = _IDENTIFIER.fullmatch(identifier.lower()).groups()
    if family not in _TERMS_BY_FAMILY:
        return identifier.lower()
    return (
        f"{family}-{version.removesuffix('.0')}"
        if version and not family.startswith("cc")
        else family
    )


def get_license_terms(identifier: str) -> str:
    return _TERMS_BY_FAMILY.get(_IDENTIFIER.fullmatch(identifier.lower())[1], "unknown")


def _build_notices() -> dict[str, str]:
    notices = dict(_LABELS_BY_PHRASE)
    for family, (names, versions) in _VERSIONED_LICENSES.items():
        notices |= dict.fromkeys(names, family)
        for version in versions.split():
            version_text = version.replace(".", " ")
            full_phrases = [
                f"{name} {prefix}{version_text}"
                for name, prefix in product(names, _VERSION_PREFIXES)
            ]
            short_phrases = (
                [f"{family}v{version_text}", f"{family} v{version_text}"]
                if family.endswith("gpl")
                else []
            )
            notices |= dict.fromkeys(
                [*full_phrases, *short_phrases, f"under the {family} {version_text}"],
                f"{family}-{version}",
            )
    for commercial, derivative in product(
        _CC_COMMERCIAL_CLAUSES, _CC_DERIVATIVE_CLAUSES
    ):
        short_form = f"by {commercial} {derivative}"
        long_forms = (
            " ".join(clauses)
            for clauses in product(
                _CC_COMMERCIAL_CLAUSES[commercial], _CC_DERIVATIVE_CLAUSES[derivative]
            )
        )
        phrases = [f"cc {short_form}", f"creativecommons org licenses {short_form}"]
        phrases += [f"creative commons attribution {clauses}" for clauses in long_forms]
        notices |= {
            " ".join(phrase.split()): "-".join(f"cc {short_form}".split())
            for phrase in phrases
        }
    return notices | {
        re.sub(r"\blicense\b", "licence", phrase): label
        for phrase, label in notices.items()
    }


# Maps each notice phrase to its license label.
NOTICES = _build_notices()
