"""Access shared storage from Spark tasks. Python workers have no JVM, so they use PyArrow."""

from pyarrow.fs import FileSystem

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and the path within it."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)
