"""URL parsing and reference resolution, following section 5 of RFC 3986."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, let

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"{_SCHEME}(?://[^/?#]*+)?"
_HOST = r"//(?:[^/?#]*@)?+(\[[0-9A-Fa-f:.]++\]|[^/?#:\[\]]++)(?::[0-9]*+)?(?=[/?#]|\z)"


def _extract_part(url: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(url, rf"(?s)\A{pattern}", 1)


def host(url: ColumnOrName) -> Column:
    """Return the lowercase host without userinfo or port, or an empty string if there is none."""
    return F.lower(_extract_part(url, _SCHEME + _HOST))


def is_web_address(url: Column) -> Column:
    """Check whether the URL uses HTTP or HTTPS and has a host."""
    return url.rlike(rf"\A(?i:https?):{_HOST}")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(path, r"/[^/]*+\z", ""))
            .when(segment == "/.", path)
            .otherwise(F.concat(path, segment))
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    path = F.regexp_replace(
        _extract_part(url, f"{_ORIGIN}([^?]*+)"), r"/\.\.?\z", "$0/"
    )
    segments = F.regexp_extract_all(path, F.lit("/[^/]*+|[^/]++"), 0)
    normalized = F.concat(
        _extract_part(url, f"({_ORIGIN})"),
        F.aggregate(segments, F.lit(""), apply_segment),
        _extract_part(url, "[^?]*+(.*)"),
    )
    return F.when(url.contains("/."), normalized).otherwise(url)


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL, dropping the fragment.

    Case, ports and percent-encoding are preserved.
    """

    def make_absolute(link: Column) -> Column:
        base_dir = F.concat(
            _extract_part(base_url, f"({_ORIGIN}(?:[^?#]*(?=/))?)"), F.lit("/")
        )
        prefix = (
            F.when(link.rlike(rf"\A{_SCHEME}"), "")
            .when(link.startswith("//"), _extract_part(base_url, f"({_SCHEME})"))
            .when(link.startswith("/"), _extract_part(base_url, f"({_ORIGIN})"))
            .otherwise(base_dir)
        )
        return (
            F.when(link == "", F.substring_index(base_url, "#", 1))
            .when(
                link.startswith("?"),
                F.concat(_extract_part(base_url, "([^?#]*+)"), link),
            )
            .otherwise(let(F.concat(prefix, link), _remove_dot_segments))
        )

    return let(F.substring_index(reference, "#", 1), make_absolute)
