"""Extract and classify the links in an HTML directory listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName, matches_fully

# All quantifiers are possessive to avoid backtracking and stack overflows on long tags.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF_NAME = r"href(?=[\s/>=])"
_BEFORE_HREF = rf"<a(?=[\s/])(?:[\s/]++|(?!{_HREF_NAME}){_ATTRIBUTE})*+{_HREF_NAME}"

# Also match comments, scripts and other tags, so that anchors embedded in them are skipped.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1|\z)"
    rf"|<[a-z][^\s/>]*+{_ATTRIBUTES}>"
)
LINK_TAG_PATTERN = rf"(?is)^{_BEFORE_HREF}"
HREF_VALUE_PATTERN = (
    rf"""{LINK_TAG_PATTERN}(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?.*"""
)


def hrefs(html: ColumnOrName) -> Column:
    """Extract the ``href`` of every anchor on a page, in document order."""

    def extract_href(tag: Column) -> Column:
        return F.replace(
            F.regexp_replace(tag, HREF_VALUE_PATTERN, "$1$2$3"),
            F.lit("&amp;"),
            F.lit("&"),
        )

    markup = F.regexp_extract_all(html, F.lit(MARKUP_PATTERN), 0)
    return F.transform(
        F.filter(markup, lambda tag: tag.rlike(LINK_TAG_PATTERN)), extract_href
    )


def is_year_folder(href: Column) -> Column:
    """Check whether the link is a directory with a numeric name, such as ``2024/``."""
    return matches_fully(href, "[0-9]+/")


def is_archive(href: Column) -> Column:
    """Check whether the link is a ZIP archive. Publishers use a lowercase extension."""
    return href.endswith(".zip")


def is_subfolder(href: Column) -> Column:
    """Check whether the link is a subdirectory, excluding the parent and absolute paths."""
    return href.endswith("/") & (href != "../") & ~href.startswith("/")
