"""Access to shared storage from within executor tasks."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a percent-encoded Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))
