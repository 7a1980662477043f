"""Default notice templates for the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice and the label assigned to files that match it.

    Key phrases are enclosed in square brackets and must match word for word. Text without brackets is treated as a
    single key phrase.
    """

    label: str
    text: str


_GNU_GRANT = (
    "is free software you can redistribute it and or modify it under the terms of the"
)
_GNU_VERSION = "as published by the Free Software Foundation either"

# Standard wording of public licence notices, labelled with each licence's short name.
NOTICE_TEMPLATES = (
    LicenceTemplate("mit", "released under the [MIT License]"),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    LicenceTemplate("apache-2", "licensed under the [Apache License], Version [2.0]"),
    LicenceTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "gpl-2", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenceTemplate(
        "gpl-2",
        f"{_GNU_GRANT} [GNU General Public License] {_GNU_VERSION} [version 2] of the License",
    ),
    LicenceTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenceTemplate(
        "gpl-3", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenceTemplate(
        "gpl-3",
        f"{_GNU_GRANT} [GNU General Public License] {_GNU_VERSION} [version 3] of the License",
    ),
    LicenceTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenceTemplate("lgpl", f"{_GNU_GRANT} [GNU Lesser General Public License]"),
    LicenceTemplate("agpl", f"{_GNU_GRANT} [GNU Affero General Public License]"),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal"),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenceTemplate("cc-by", "licensed under [CC BY 4.0]"),
    LicenceTemplate(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    LicenceTemplate("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    LicenceTemplate("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)
