"""Text templates matched by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license.

    Attributes:
        min_coverage: Minimum fraction of the template's words that a span must contain. A value of
            1 requires an exact phrase match, with all words consecutive.
        key_phrase: Part of the text that a span must match exactly, because it is all that
            distinguishes this license from a related one.
    """

    name: str
    label: str
    text: str
    min_coverage: float = 1.0
    key_phrase: str = ""


# The most common license phrases on web pages.
BASE_PHRASES = (
    Template("mit-phrase", "mit", "under the MIT license"),
    Template("apache-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

# Other license names and SPDX tags.
NAMES = (
    Template("gpl-2-name", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3-name", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl-name", "lgpl", "GNU Lesser General Public License"),
    Template("agpl-name", "agpl", "GNU Affero General Public License"),
    Template("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-name", "cc-by", "CC BY 4.0"),
    Template("cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0-name", "cc0", "CC0 1.0 Universal"),
    Template("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache-tag", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("reserved", "all-rights-reserved", "All rights reserved"),
)

# Standard public license notices, matched approximately because copies are often slightly reworded.
NOTICES = tuple(
    Template(f"{label}-notice", label, text, min_coverage=0.7)
    for label, text in {
        "mit": """
            Permission is hereby granted, free of charge, to any person obtaining a copy of this
            software and associated documentation files (the "Software"), to deal in the Software
            without restriction, including without limitation the rights to use, copy, modify,
            merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "apache-2": """
            Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
            file except in compliance with the License. You may obtain a copy of the License at""",
        "bsd": """
            Redistribution and use in source and binary forms, with or without modification, are
            permitted provided that the following conditions are met: Redistributions of source
            code must retain the above copyright notice, this list of conditions and the following
            disclaimer""",
        "isc": """
            Permission to use, copy, modify, and/or distribute this software for any purpose with
            or without fee is hereby granted, provided that the above copyright notice and this
            permission notice appear in all copies""",
        "mpl-2": """
            This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
            a copy of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """
            This is free and unencumbered software released into the public domain. Anyone is free
            to copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

# The GNU licenses share one notice, which differs only in the license's name.
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation"""
GNU_NOTICES = tuple(
    Template(f"{label}-notice", label, _GNU_NOTICE.format(name), 0.7, key_phrase=name)
    for label, name in {
        "gpl": "GNU General Public License",
        "lgpl": "GNU Lesser General Public License",
        "agpl": "GNU Affero General Public License",
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES, *GNU_NOTICES)
