"""Templates for detecting common licences, covering standard notices and short references."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence template. ``text`` may match partially, but each of the ``key_phrases`` must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...]

    @classmethod
    def phrase(cls, label: str, text: str) -> "Notice":
        """Create a notice for a short reference that requires an exact phrase match."""
        return cls(label, text, (text,))


def _build_gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )
    key_phrases = (name, f"version {version}")
    return [
        Notice(label, header, key_phrases),
        Notice(label, f"{name}, version {version}", key_phrases),
    ]


def _build_creative_commons_notices(terms: str, name: str) -> list[Notice]:
    label = f"cc-{terms.lower()}"
    return [
        Notice.phrase(label, f"CC {terms}"),
        Notice.phrase(label, f"Creative Commons {name}"),
    ]


_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_KEY_PHRASES = ("in source and binary forms", "in binary form must reproduce")

NOTICES = (
    Notice.phrase("mit", "under the MIT License"),
    Notice.phrase("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Notice.phrase("apache-2", "Apache License, Version 2"),
    Notice.phrase("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    Notice("bsd-2-clause", _BSD_TEXT, _BSD_KEY_PHRASES),
    Notice(
        "bsd-3-clause",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
        (*_BSD_KEY_PHRASES, "endorse or promote"),
    ),
    Notice.phrase("bsd-2-clause", "BSD 2-Clause"),
    Notice.phrase("bsd-3-clause", "BSD 3-Clause"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "appear in all copies"),
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Notice.phrase("mpl-2", "Mozilla Public License, Version 2.0"),
    *_build_gnu_notices("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_notices("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_notices("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_notices("agpl-3", "GNU Affero General Public License", "3"),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Notice.phrase("cc-by", "CC BY 4.0"),
    Notice.phrase("cc-by", "Creative Commons Attribution"),
    Notice.phrase("cc0", "CC0 1.0"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Notice.phrase("all-rights-reserved", "All rights reserved"),
)
