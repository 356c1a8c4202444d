"""Strict parsing of JSON and XML strings against a DDL schema.

Declare every leaf field as a string and cast it afterwards: a single value of the wrong type would
otherwise mark the whole document as corrupt.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    from_json,
    from_xml,
    json_array_length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfmargin.functions.arrays import bind_once

FieldExtractor = Callable[[Column], Column]
RawXmlExtractor = Callable[[Column], Column]

# Schema fields that ``parse_xml_with_raw_elements`` uses to locate an element's raw XML.
XML_SPAN_FIELDS = "_excerptStart int, excerptEnd int"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

_NON_ELEMENT_MARKUP = r"(?s:<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>)"
_REST_OF_TAG = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
_PROLOG = r"(?s)\A(?:[^<]++|<\?.*?\?>|<!--.*?-->|<![^>]*+>)*+"
_EPILOG = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+\z"
# Fast path: the root's first closing tag ends the document. This validates most documents without counting tags.
_SINGLE_ROOT_PATTERN = rf"{_PROLOG}<([^\s/>]++){_REST_OF_TAG}(?:(?<=/>)|(?<!/>)(?:[^<]++|<(?!/\1[\s>]))*+</\1\s*>){_EPILOG}"
_NAMESPACE = r"""\sxmlns:([^\s=<>"'/]++)\s*=\s*(?:"[^"<]*+"|'[^'<]*+')"""


def parse_json(
    text: Column, schema_ddl: str, extract: FieldExtractor = lambda root: root
) -> Column:
    """Parse JSON and apply ``extract`` to the struct. Return null unless the text is exactly one JSON value.

    A value that does not match the schema becomes null, or a struct of nulls, without affecting its siblings.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    root = bind_once(
        from_json(
            text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _JSON_OPTIONS
        ),
        # Spark also marks schema mismatches as corrupt, and one mismatched element would null its whole array.
        lambda parsed: when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).when(
            try_parse_json(text).isNotNull(),
            _parse_json_by_level(text, DataType.fromDDL(schema_ddl)),
        ),
    )
    is_json_null = text.rlike(r"\A\s*null\s*\z")
    return when(
        is_single_value,
        bind_once(
            root, lambda value: when(value.isNotNull() | is_json_null, extract(value))
        ),
    )


def parse_xml(
    text: Column, schema_ddl: str, extract: FieldExtractor = lambda root: root
) -> Column:
    """Parse XML and apply ``extract`` to a struct of the root's children. Return null for malformed XML.

    Namespaces are ignored, attribute names are prefixed with an underscore, and text is not trimmed.
    """
    return bind_once(
        _from_xml(text, schema_ddl),
        lambda root: when(_is_well_formed(root, text), extract(root)),
    )


def parse_xml_with_raw_elements(
    text: Column,
    schema_ddl: str,
    tags: Sequence[str],
    extract: Callable[[Column, RawXmlExtractor], Column],
) -> Column:
    """Like ``parse_xml``, but also pass ``extract`` a function that returns a parsed element's raw XML.

    The element's tag must be in ``tags`` and its schema must include ``XML_SPAN_FIELDS``. The text is split at those
    tags and each is annotated with its segment index, so the XML parser pairs the start and end tags. The raw XML is
    returned verbatim, plus any namespace declarations it needs to be parsed on its own.
    """
    tag_regex = rf"(?:[^\s<>/:]++:)?(?:{'|'.join(tags)})(?=[\s/>])"
    segments = regexp_extract_all(
        text,
        lit(
            rf"</?{tag_regex}{_REST_OF_TAG}|(?:[^<]++|{_NON_ELEMENT_MARKUP}|<(?!/?{tag_regex}))++|<"
        ),
        0,
    )
    namespaces = array_distinct(regexp_extract_all(text, lit(_NAMESPACE), 0))

    def add_span_marker(segment: Column, index: Column) -> Column:
        start = regexp_replace(
            segment, r"/?>\z", concat(lit(' excerptStart="'), index, lit('"$0'))
        )
        end = concat(lit("<excerptEnd>"), index, lit("</excerptEnd>"), segment)
        return (
            when(~segment.rlike(rf"\A</?{tag_regex}"), segment)
            .when(segment.startswith("</"), end)
            .otherwise(start)
        )

    def parse(source: Column) -> Column:
        def get_raw_xml(element: Column) -> Column:
            return _excerpt(
                source["pieces"],
                source["namespaces"],
                element["_excerptStart"],
                element["excerptEnd"],
            )

        root = _from_xml(
            array_join(transform(source["pieces"], add_span_marker), ""), schema_ddl
        )
        return bind_once(
            root,
            lambda root: when(_is_well_formed(root, text), extract(root, get_raw_xml)),
        )

    return bind_once(
        struct(
            segments.alias("pieces"),
            bind_once(namespaces, _deduplicate_namespaces).alias("namespaces"),
        ),
        parse,
    )


def get_nested_field(value: Column, path: str) -> Column:
    """Return the nested field at a slash-separated path within a parsed element."""
    for name in path.split("/"):
        value = value[name]
    return value


def _parse_json_by_level(text: Column, schema: DataType) -> Column:
    """Parse JSON recursively, one level at a time, reading each level's nested values as strings."""
    if isinstance(schema, ArrayType):
        elements = when(text.startswith("["), from_json(text, "array<string>"))
        return transform(
            elements, lambda element: _parse_json_by_level(element, schema.elementType)
        )
    if not isinstance(schema, StructType):
        return text
    top_level = from_json(text, ", ".join(f"{name} string" for name in schema.names))
    if not any(isinstance(field.dataType, ArrayType | StructType) for field in schema):
        return top_level
    return bind_once(
        top_level,
        lambda raw: struct(
            *(
                _parse_json_by_level(raw[child.name], child.dataType).alias(child.name)
                for child in schema
            )
        ),
    )


def _from_xml(text: Column, schema_ddl: str) -> Column:
    return from_xml(
        text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _XML_OPTIONS
    )


def _is_well_formed(root: Column, text: Column) -> Column:
    """Check for parse errors and for trailing content, which Spark misses because it stops after the root element."""

    def update_depth(depth: Column, tag: Column) -> Column:
        """Return the depth after ``tag``. It starts at 1, becomes 0 when the root closes, and null on any later tag."""
        next_depth = depth + when(tag.startswith("</"), -1).when(
            tag.endswith("/>"), 0
        ).otherwise(1)
        return when(depth > 0, when(next_depth == 1, 0).otherwise(next_depth))

    tags = array_remove(
        regexp_extract_all(
            text, lit(rf"{_NON_ELEMENT_MARKUP}|(<(?!!){_REST_OF_TAG})"), 1
        ),
        "",
    )
    ends_with_tag = text.rlike(rf"(?s)</[^<>]++>{_EPILOG}")
    root_closes_last = ends_with_tag & (aggregate(tags, lit(1), update_depth) == 0)
    return root[_CORRUPT_RECORD_COLUMN].isNull() & (
        text.rlike(_SINGLE_ROOT_PATTERN) | root_closes_last
    )


def _deduplicate_namespaces(declarations: Column) -> Column:
    def get_prefix(declaration: Column) -> Column:
        return regexp_extract(declaration, _NAMESPACE, 1)

    prefixes = transform(declarations, get_prefix)
    deduped = F.filter(
        declarations,
        lambda decl, index: array_position(prefixes, get_prefix(decl)) == index + 1,
    )
    return transform(
        deduped,
        lambda decl: struct(
            get_prefix(decl).alias("prefix"), decl.alias("declaration")
        ),
    )


def _excerpt(
    segments: Column, namespaces: Column, start: Column, end: Column
) -> Column:
    start_tag = segments[start]
    text = array_join(
        F.slice(segments, start + 1, coalesce(end, start) - start + 1), ""
    )
    declared_prefixes = regexp_extract_all(start_tag, lit(_NAMESPACE), 1)
    missing_namespaces = F.filter(
        namespaces,
        lambda ns: text.contains(concat(ns["prefix"], lit(":")))
        & ~array_contains(declared_prefixes, ns["prefix"]),
    )
    return overlay(
        text,
        array_join(missing_namespaces["declaration"], ""),
        regexp_instr(start_tag, lit(r"[\s/>]")),
        0,
    )
