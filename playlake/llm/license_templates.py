"""Default phrase and notice templates for license scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to match. A document gets `label` if at least the `similarity` fraction of it appears in order."""

    label: str
    text: str
    similarity: float = 1.0


# Key phrases, which must match verbatim.
KEY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Names commonly used to cite other licenses.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "Apache License"),
    Template("bsd", "BSD License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
)

# Opening sentences of standard notices, fuzzy-matched because they are often slightly reworded.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
        0.75,
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        0.75,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        0.75,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        0.75,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
        0.75,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.75,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.75,
    ),
)

TEMPLATES = KEY_PHRASES + LICENSE_NAMES + NOTICES
