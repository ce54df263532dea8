"""Decoding JSON payloads into typed columns.

A field takes its JSON value only when the value fits the column type:

- string columns take JSON strings (escapes decoded, nothing trimmed);
- double columns take any JSON number, bare ``NaN`` and ``Infinity`` included;
- int and bigint columns take integral numbers written without a fraction or
  exponent;
- a quoted number fits no numeric column.

A null or empty text, or one that is not a single JSON object, yields all fields
null.  Unknown fields are ignored.

``from_json`` does almost all of this JVM-side, keeping the fields that parsed
when another one fails.  Two of its conversions are more lenient than the rules
above, and are corrected here with cheap checks that only run on rows that
could be affected: it returns the raw JSON text of a non-string value for a
string column, and it reads the quoted words ``"NaN"`` and ``"Infinity"`` as
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import struct_of

_JSON_SPACE = " \t\r\n"

# Known fields plus any JSON value, for rescuing off-schema data.
RESCUE_MAP_TYPE = "map<string,variant>"


_STRICT = {"allowSingleQuotes": "false"}


def looks_like_object(text: Column) -> Column:
    """True when the text, without surrounding JSON white space, is braced and holds one object only.

    ``from_json`` stops reading at the end of the first object.  Text with another
    closing brace before its last character may go on after that end, so it is
    parsed once more as the only element of an array and as the only member of
    an object; neither accepts anything behind it.
    """
    bare = F.btrim(text, F.lit(_JSON_SPACE))
    element = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", _STRICT)) == 1
    member = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "map<string,variant>", _STRICT).isNotNull()
    single = F.when(F.instr(bare, "}") < F.length(bare), F.coalesce(element & member, F.lit(False))).otherwise(True)
    return bare.startswith("{") & bare.endswith("}") & single


def _is_text(text: Column, field: str) -> Column:
    """True when the object's own member ``field`` is a JSON string.

    In an object without inner objects the member's name can't stand anywhere else,
    so the raw text tells; otherwise the members are parsed.
    """
    flat = F.call_function("locate", F.lit("{"), text, F.instr(text, "{") + 1) == 0
    parsed = F.schema_of_variant(parse_members(text).getItem(field)) == "STRING"
    return (
        F.when(flat & (F.instr(text, f'"{field}":"') > 0), True)
        .when(flat, text.rlike(f'"{field}"\\s*:\\s*"'))
        .otherwise(F.coalesce(parsed, F.lit(False)))
    )


def _string_field(parsed: Column, text: Column, field: str) -> Column:
    value = parsed.getField(field)
    # Only values that read like a JSON number, literal, object or array can
    # come from a non-string token.
    maybe_raw = value.rlike(r'^(-?[0-9]|true$|false$|"?(NaN|[-+]?Infinity|[-+]?INF)"?$|\{|\[)')
    return F.when(value.isNull() | ~maybe_raw, value).when(_is_text(text, field), value)


def _double_field(parsed: Column, text: Column, field: str) -> Column:
    value = parsed.getField(field)
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(special & _is_text(text, field), F.lit(None).cast("double")).otherwise(value)


def parse_record(text: Column, fields: list[tuple[str, str]]) -> Column:
    """``from_json`` of the text into the given fields (lenient, see module doc)."""
    return F.from_json(text, struct_of(fields), _STRICT)


def typed_fields(parsed: Column, text: Column, fields: list[tuple[str, str]], braced: Column | None = None
                 ) -> list[Column]:
    """The decoded fields, one aliased column each, following the fit rules.

    ``parsed`` must be ``parse_record(text, fields)`` (or a column holding it);
    ``braced`` may hold ``looks_like_object(text)`` already computed.
    """
    valid = braced if braced is not None else looks_like_object(text)
    out = []
    for name, kind in fields:
        if kind == "string":
            value = _string_field(parsed, text, name)
        elif kind == "double":
            value = _double_field(parsed, text, name)
        else:
            value = parsed.getField(name)
        out.append(F.when(valid, value).alias(name))
    return out


def allow_repeated_keys(spark) -> None:
    """Let a repeated JSON key keep its last value when members are parsed into a map.

    Typed parsing already keeps the last value; without this setting a single
    payload with a repeated key would fail the whole job when parsed into a
    map.  Functions that parse members call it on their session.
    """
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def parse_members(text: Column) -> Column:
    """Every member of a JSON object with its original value (null if not an object).

    Select it into its own column once and pass that column on: each
    reference to this expression would parse the text again.
    """
    return F.from_json(text, RESCUE_MAP_TYPE, _STRICT)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (false for null text)."""
    return F.coalesce(looks_like_object(text) & parse_members(text).isNotNull(), F.lit(False))


def misfit_names(members: Column, typed: dict[str, Column], known: list[str]) -> Column:
    """Names of known fields whose JSON value is not null but did not decode.

    ``members`` is ``parse_members(text)`` already selected as a column, and
    ``typed`` maps each known field to its decoded column.
    """
    return F.array_compact(
        F.array(
            *[
                F.when(
                    members.getItem(name).isNotNull()
                    & ~F.is_variant_null(members.getItem(name))
                    & typed[name].isNull(),
                    F.lit(name),
                )
                for name in known
            ]
        )
    )


def rescued_members(members: Column, misfits: Column, known: list[str]) -> Column:
    """The members outside ``known`` plus the misfits, with their original values.

    The per-member filter only tests a constant list, and the misfits are
    looked up by name, so the per-row work on ``misfits`` happens once, not once
    per member.
    """
    known_names = F.array(*[F.lit(n) for n in known])
    unknown = F.map_filter(members, lambda k, _v: ~F.array_contains(known_names, k))
    wrong_type = F.map_from_arrays(misfits, F.transform(misfits, lambda n: F.element_at(members, n)))
    return F.map_concat(unknown, wrong_type)


def rescued_json(rescued: Column) -> Column:
    """JSON text of the rescued members, null when there are none."""
    return F.when(F.size(rescued) > 0, F.to_json(rescued))
