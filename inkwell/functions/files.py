"""File metadata as native column expressions: name, extension, size, format, id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkwell.functions.timefmt import utc_compact_micros

_BYTES_PER_MB = 1024 * 1024

# Suffixes routed to each extractor, tested on the lower-cased path.
IMAGE_SUFFIXES = (".png", ".jpg", ".jpeg", ".tiff", ".bmp", ".gif")
PDF_SUFFIXES = (".pdf",)
TEXT_SUFFIXES = (".txt",)

# RFC 4122 namespace for ISO OIDs, used for name-based (version 5) ids.
NAMESPACE_OID_HEX = "6ba7b8129dad11d180b400c04fd430c8"


def file_name(path: Column) -> Column:
    """Base name: the path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_extension(name: Column) -> Column:
    """Last suffix with its dot, case kept. Leading dots do not start a suffix;
    '' when there is none ('README', '.DS_Store'); '.' for a trailing dot."""
    return F.regexp_extract(name, r"(?s)^\.*[^.].*(\.[^.]*)$", 1)


def file_size_mb(length: Column) -> Column:
    """Size in MB (bytes / 2^20) as FLOAT."""
    return (length / F.lit(_BYTES_PER_MB)).cast("float")


def _ends_with_any(lowered: Column, suffixes) -> Column:
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | lowered.endswith(suffix)
    return cond


def detect_format(path: Column) -> Column:
    """Extractor class by a case-insensitive test of how the path ends:
    'image', 'pdf', 'text' or 'unsupported'."""
    lowered = F.lower(path)
    return (F.when(_ends_with_any(lowered, IMAGE_SUFFIXES), "image")
            .when(_ends_with_any(lowered, PDF_SUFFIXES), "pdf")
            .when(_ends_with_any(lowered, TEXT_SUFFIXES), "text")
            .when(path.isNotNull(), "unsupported"))


def uuid5(name: Column, namespace_hex: str = NAMESPACE_OID_HEX) -> Column:
    """RFC 4122 version-5 UUID of the UTF-8 bytes of ``name``.

    SHA-1 over namespace bytes and name; the version digit becomes 5 and the
    variant digit keeps its two low bits with the high bits set to '10'.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    text = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.concat(F.lit("5"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)), F.substring(digest, 21, 12))
    return F.when(name.isNotNull(), text)


def document_uuid(path: Column, modification_time: Column) -> Column:
    """Repeatable id of one file version: UUIDv5 of '<path>-<yyyyMMddHHmmss><micros>'
    with the modification time in UTC, so a retry gives the same id."""
    return uuid5(F.concat(path, F.lit("-"), utc_compact_micros(modification_time)))


def content_base64(content: Column) -> Column:
    """File bytes as standard Base64 on one line ('' for no bytes)."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")
