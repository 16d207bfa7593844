"""Text templates for licence detection."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice with required key phrases in brackets. Each phrase may be offset by up to ``slack`` words."""

    label: str
    wording: str
    slack: int = 0


# Generic phrases that identify a licence family regardless of context.
BASE_TEMPLATES = (
    LicenceTemplate("cc-by", "[CC BY]"),
    LicenceTemplate("gpl", "[General Public License]"),
    LicenceTemplate("reserved", "[All rights reserved]"),
)

# The standard notices, opening sentences and SPDX tags of common public licences.
DEFAULT_TEMPLATES = (
    *BASE_TEMPLATES,
    LicenceTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenceTemplate(
        "apache-2.0", "Licensed under the [Apache License], Version [2.0]", slack=1
    ),
    LicenceTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
        slack=4,
    ),
    LicenceTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    LicenceTemplate("cc-by-nc", "Licensed under [CC BY-NC]"),
    LicenceTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    LicenceTemplate("cc-by-nd", "Licensed under [CC BY]-[ND]", slack=1),
    LicenceTemplate("cc-by-sa", "Licensed under [CC BY]-[SA]", slack=1),
    LicenceTemplate(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution]-[ShareAlike]",
        slack=1,
    ),
    LicenceTemplate("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenceTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenceTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenceTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
        2,
    ),
    LicenceTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenceTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenceTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
        2,
    ),
    LicenceTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
        slack=2,
    ),
    LicenceTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenceTemplate("mit", "Released under the [MIT License]"),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this software and "
        "associated documentation files",
        slack=3,
    ),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate(
        "mpl-2.0",
        "subject to the terms of the [Mozilla Public License], v. [2.0]",
        slack=1,
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
        slack=2,
    ),
)
