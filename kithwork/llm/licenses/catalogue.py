"""Catalogue of license notice phrases and the usage category of each license."""

import re
from typing import NamedTuple

# Ordered from most to least restrictive. Licenses missing from the catalogue are "unknown".
USAGE_CATEGORIES = ("restricted", "unknown", "copyleft", "weak-copyleft", "permissive")
RESTRICTED, UNKNOWN, COPYLEFT, WEAK_COPYLEFT, PERMISSIVE = range(len(USAGE_CATEGORIES))

# License families by usage category. A label's family is its longest matching hyphen-delimited prefix.
_FAMILIES_BY_USAGE = {
    PERMISSIVE: "0bsd apache bsd bsl-1 cc-by cc0 isc mit odc-by public-domain python-2 unlicense wtfpl zlib",
    WEAK_COPYLEFT: "cddl epl lgpl mpl",
    COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    RESTRICTED: "all-rights-reserved busl cc-by-nc cc-by-nd elastic proprietary sspl",
}
_USAGE_BY_FAMILY = {
    family: usage
    for usage, families in _FAMILIES_BY_USAGE.items()
    for family in families.split()
}

SPDX_TAG_PHRASE = "spdx license identifier"

# Confidence, by type of finding, that the license applies to the document itself.
TAG, GRANT, NAME, HINT = 1.0, 0.9, 0.7, 0.4


class LicenseNotice(NamedTuple):
    """A notice to detect. ``phrase`` is lower-case, single-spaced words; matching ignores punctuation between them."""

    phrase: str
    label: str
    confidence: float


# The most common notices. Reports count these separately so that metrics stay comparable as the catalogue grows.
BASE_NOTICES = (
    LicenseNotice("under the mit license", "mit", GRANT),
    LicenseNotice("apache license version 2", "apache-2", GRANT),
    LicenseNotice("cc by nc", "cc-by-nc", NAME),
)

NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit license", "mit", NAME),
    LicenseNotice("mit licence", "mit", NAME),
    LicenseNotice(
        "permission is hereby granted free of charge to any person obtaining a copy",
        "mit",
        GRANT,
    ),
    LicenseNotice("apache license 2", "apache-2", NAME),
    LicenseNotice("apache org licenses license 2", "apache-2", GRANT),
    LicenseNotice("bsd license", "bsd", NAME),
    LicenseNotice("bsd 2 clause", "bsd-2-clause", NAME),
    LicenseNotice("bsd 3 clause", "bsd-3-clause", NAME),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", GRANT),
    LicenseNotice("isc license", "isc", NAME),
    LicenseNotice("boost software license", "bsl-1", NAME),
    LicenseNotice(
        "free and unencumbered software released into the public domain",
        "unlicense",
        GRANT,
    ),
    LicenseNotice("gnu general public license", "gpl", NAME),
    LicenseNotice("gnu general public license version 2", "gpl-2", GRANT),
    LicenseNotice("gnu general public license version 3", "gpl-3", GRANT),
    LicenseNotice("gplv2", "gpl-2", NAME),
    LicenseNotice("gplv3", "gpl-3", NAME),
    LicenseNotice("gnu lesser general public license", "lgpl", NAME),
    LicenseNotice("gnu affero general public license", "agpl", NAME),
    LicenseNotice("gnu free documentation license", "gfdl", NAME),
    LicenseNotice("mozilla public license", "mpl", NAME),
    LicenseNotice("eclipse public license", "epl", NAME),
    LicenseNotice("open database license", "odbl", NAME),
    LicenseNotice("cc0 1 0", "cc0-1", NAME),
    LicenseNotice("creativecommons org publicdomain zero", "cc0-1", GRANT),
    LicenseNotice("cc by 3 0", "cc-by-3", NAME),
    LicenseNotice("cc by 4 0", "cc-by-4", NAME),
    LicenseNotice("creative commons attribution 4 0", "cc-by-4", NAME),
    LicenseNotice("creativecommons org licenses by 4 0", "cc-by-4", GRANT),
    LicenseNotice("cc by sa", "cc-by-sa", NAME),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa", NAME),
    LicenseNotice("creativecommons org licenses by sa", "cc-by-sa", GRANT),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc", NAME),
    LicenseNotice("creativecommons org licenses by nc", "cc-by-nc", GRANT),
    LicenseNotice("cc by nd", "cc-by-nd", NAME),
    LicenseNotice("creative commons attribution noderivatives", "cc-by-nd", NAME),
    LicenseNotice("creativecommons org licenses by nd", "cc-by-nd", GRANT),
    LicenseNotice("dedicated to the public domain", "public-domain", NAME),
    LicenseNotice("all rights reserved", "all-rights-reserved", HINT),
    LicenseNotice("proprietary and confidential", "proprietary", NAME),
)


def normalize_license_id(identifier: str) -> str:
    """Normalize a license identifier to a label: ``Apache-2.0`` to ``apache-2``, ``GPL-3.0-or-later`` to ``gpl-3``."""
    return re.sub(r"\.0(?![\d.])|(?:-only|-or-later|\+)$", "", identifier.lower())


def get_usage_category(label: str) -> int:
    family = label
    while family and family not in _USAGE_BY_FAMILY:
        family = family.rpartition("-")[0]
    return _USAGE_BY_FAMILY.get(family, UNKNOWN)
