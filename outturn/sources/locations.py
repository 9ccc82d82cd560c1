"""File system access for Python tasks, which cannot use the JVM's Hadoop file systems."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# A URI as Hadoop formats it: scheme, optional authority and an unescaped path.
_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def mounted_path(uri: str) -> str | None:
    """Return the local path for a `file:` URI, or None for any other scheme."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    return uri_match["path"] if uri_match["scheme"] == "file" else None


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and the path within it."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    if uri_match["scheme"] == "file":
        return LocalFileSystem(), uri_match["path"]
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}{quote(uri_match['path'])}"
    )
