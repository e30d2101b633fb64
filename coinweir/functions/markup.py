"""Column expressions for extracting elements and text from flat, well-formed HTML."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the rest of a tag after its name. Quoted attribute values may contain ">".
_TAG_SUFFIX_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_TAG_PATTERN = r"</?[A-Za-z]" + _TAG_SUFFIX_PATTERN
_HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
# Numeric and legacy named entities may omit the semicolon; the longest matching name takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_ENTITY_PATTERN = (
    rf"&(?:#\d+;?|#[xX]\p{{XDigit}}+;?|\w{{1,32}};|{'|'.join(_LEGACY_ENTITY_NAMES)})"
)
_MAX_CODE_POINT = 0x10FFFF


def strip_hidden_markup(markup: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return F.regexp_replace(markup, _HIDDEN_MARKUP_PATTERN, "")


def _build_element_pattern(tag: str) -> str:
    return rf"(?is)<{tag}(?=[\s>]){_TAG_SUFFIX_PATTERN}((?:[^<]++|<(?!/{tag}\s*>))*+)</{tag}\s*>"


def extract_first_element(markup: Column, tag: str) -> Column:
    """Return the inner HTML of the first ``tag`` element, or an empty string if there is none."""
    return F.regexp_extract(markup, _build_element_pattern(tag), 1)


def elements(markup: Column, tag: str) -> Column:
    """Return the inner HTML of every ``tag`` element, in document order."""
    return F.regexp_extract_all(markup, F.lit(_build_element_pattern(tag)), 1)


def _constant_map(entries: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), "map<string, string>")


def _decode_numeric_entity(entity: Column) -> Column:
    code_point = F.coalesce(
        F.regexp_extract(entity, r"\A&#(\d+);?\z", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(entity, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
        ).try_cast("int"),
    )
    # Browsers interpret code points 128 to 159 as Windows-1252 characters, such as dashes and quotes.
    cp1252_map = _constant_map(
        {str(code): html.unescape(f"&#{code};") for code in range(128, 160)}
    )
    is_valid = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return F.coalesce(
        F.try_element_at(cp1252_map, code_point.cast("string")),
        F.decode(
            F.unhex(F.lpad(F.hex(F.when(is_valid, code_point)), 8, "0")), "UTF-32"
        ),
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown entities unchanged."""
    # Lookups in a constant map are linear scans, so put the most common entities first.
    names = ("nbsp;", "amp;", "quot;", "lt;", "gt;", *html5)
    entity_map = _constant_map({f"&{name}": html5[name] for name in names})

    def decode_token(token: Column) -> Column:
        named_character = F.when(
            token.startswith("&"), F.try_element_at(entity_map, token)
        )
        character = F.when(
            token.startswith("&#"), _decode_numeric_entity(token)
        ).otherwise(named_character)
        return F.coalesce(character, token)

    decoded = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(f"{_ENTITY_PATTERN}|&|[^&]+"), 0),
            decode_token,
        ),
        "",
    )
    return F.when(text.rlike("&(?!nbsp;)"), decoded).otherwise(
        F.replace(text, F.lit("&nbsp;"), F.lit(html5["nbsp;"]))
    )


def visible_text(markup: Column) -> Column:
    """Strip tags, decode entities and trim whitespace, including non-breaking spaces."""
    text = decode_entities(
        F.when(
            markup.contains("<"), F.regexp_replace(markup, _TAG_PATTERN, "")
        ).otherwise(markup)
    )
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
