"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license. Matching ignores case and punctuation.

    Attributes:
        name: Distinguishes templates that share a ``label``.
        min_percent: Minimum similarity for a match, based on word-level edit distance relative to the template's
            length. Short phrases must match exactly, while notices vary in names, versions and line markers.
    """

    name: str
    label: str
    text: str
    min_percent: int = 100


def _name_templates(label_by_phrase: dict[str, str]) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(phrase, label, phrase)
        for phrase, label in label_by_phrase.items()
    )


def _notice_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(f"{label} notice", label, text, min_percent=80)


# The names of the three most common licenses, with their labels.
COMMON_NAMES = _name_templates(
    {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
)

# The names of other licenses, plus "all rights reserved" (no license granted), with their labels.
OTHER_NAMES = _name_templates(
    {
        "affero general public license": "agpl",
        "all rights reserved": "all-rights-reserved",
        "boost software license": "boost",
        "bsd license": "bsd",
        "bsd 2 clause": "bsd",
        "bsd 3 clause": "bsd",
        "cc0 1.0": "cc0",
        "eclipse public license": "epl",
        "gnu free documentation license": "gfdl",
        "isc license": "isc",
        "lesser general public license": "lgpl",
        "mozilla public license": "mpl",
    }
)

# Short and long names of the Creative Commons licenses, and their published versions.
_CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nd": "attribution noderivatives",
    "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

CREATIVE_COMMONS = _name_templates(
    {
        f"{name} {version}": f"cc-{short_name}"
        for short_name, long_name in _CC_TERMS.items()
        for name in (f"cc {short_name}", f"creative commons {long_name}")
        for version in _CC_VERSIONS
    }
)

# The grant clauses from each license's standard notice.
NOTICES = (
    _notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    _notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    _notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
    _notice_template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + CREATIVE_COMMONS + NOTICES
