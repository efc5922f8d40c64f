"""The state of the library's own code, so that tables and streams made by older code are not taken for current ones."""

from __future__ import annotations

import hashlib
from functools import cache
from pathlib import Path


@cache
def code_version() -> str:
    """Short hash of the modules that load, clean and write tables."""
    package = Path(__file__).parent.parent
    digest = hashlib.sha256()
    for folder in ("functions", "operators", "plans", "sources", "streaming"):
        for path in sorted((package / folder).glob("*.py")):
            digest.update(path.name.encode() + path.read_bytes())
    return digest.hexdigest()[:16]
