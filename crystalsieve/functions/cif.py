"""CIF text to typed columns, a batch of files at a time.

One regular expression splits a file into its words, quoted values, text fields and
comments.  Tags then take the value that follows them, and loops are cut into columns,
which are looked up by header name.  Numbers are checked and converted for all files of a
batch together.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crystalsieve.functions.text import NUMBER_PATTERN, WARNING_MARKER

CELL_TAGS = {
    "a": "_cell_length_a",
    "b": "_cell_length_b",
    "c": "_cell_length_c",
    "alpha": "_cell_angle_alpha",
    "beta": "_cell_angle_beta",
    "gamma": "_cell_angle_gamma",
}

SYMOP_TAGS = ("_symmetry_equiv_pos_as_xyz", "_space_group_symop_operation_xyz")

# Single values by column; the last one given to any of the tags counts.
TEXT_TAGS = {
    "space_group": ("_symmetry_space_group_name_H-M", "_space_group_name_H-M_alt"),
    "declared_formula_sum": ("_chemical_formula_sum",),
    "declared_formula_structural": ("_chemical_formula_structural",),
}
NUMBER_TAGS = {
    **{name: (tag,) for name, tag in CELL_TAGS.items()},
    "space_group_number": ("_symmetry_Int_Tables_number", "_space_group_IT_number"),
    "declared_volume": ("_cell_volume",),
    "declared_z": ("_cell_formula_units_Z",),
}

SITE_COLUMNS = {
    "element": "_atom_site_type_symbol",
    "label": "_atom_site_label",
    "multiplicity": "_atom_site_symmetry_multiplicity",
    "x": "_atom_site_fract_x",
    "y": "_atom_site_fract_y",
    "z": "_atom_site_fract_z",
    "occupancy": "_atom_site_occupancy",
}
_SITE_NUMBERS = ("multiplicity", "x", "y", "z", "occupancy")

#: Files whose words and values are held as Python objects at once.
SLICE_FILES = 500

CONTENT_TYPE = (
    "struct<flagged: boolean, block: string, "
    + ", ".join(f"{name}: string" for name in TEXT_TAGS) + ", " + ", ".join(f"{name}: double" for name in NUMBER_TAGS)
    + ", symops: array<string>, site_rows: array<struct<element: string, label: string, "
    + ", ".join(f"{name}: double" for name in _SITE_NUMBERS) + ">>>")

# A text field from line start to line start, a quoted value (its closing quote comes before
# white space), a comment, or a bare word.
_TOKEN = re.compile(r"""^;(?s:.*?)(?:\n;|\Z)|'(?:[^'\n]|'(?=\S))*+'(?!\S)|"(?:[^"\n]|"(?=\S))*+"(?!\S)|\#[^\n]*|\S+""", re.M)


def _value(token: str) -> str | None:
    """A token without its quotes; None for a text field that never ends."""
    first = token[0]
    if first == ";" and "\n" in token:
        return token[1:-2].strip() if token.endswith("\n;") else None
    return token[1:-1] if first in "'\"" and len(token) > 1 and token[-1] == first else token


def _values(tokens: list[str]) -> list[str | None]:
    return [_value(t) if t[0] in "'\";" else t for t in tokens]


def read_tokens(text: str) -> tuple[str, dict[str, tuple[int, str]], list[tuple[list[str], list[str]]]]:
    """The first block's name, each tag's last place and value, and the header and tokens of every loop."""
    tokens = _TOKEN.findall(text)
    if "#" in text:
        tokens = [t for t in tokens if t[0] != "#"]
    marks = [i for i, t in enumerate(tokens) if t[0] == "_" or t == "loop_" or t[:5] == "data_"]
    marks.append(len(tokens))
    block, single, loops, k = None, {}, [], 0
    while k < len(marks) - 1:
        at, k = marks[k], k + 1
        token = tokens[at]
        if token == "loop_":
            start = at + 1
            while start < len(tokens) and marks[k] == start and tokens[start][0] == "_":
                start, k = start + 1, k + 1
            loops.append((tokens[at + 1:start], tokens[start:marks[k]]))
        elif token[0] != "_":
            block = token[5:] if block is None else block
        elif marks[k] > at + 1 and (value := _value(tokens[at + 1])) is not None:
            single[token] = (at, value)
    return block or "", single, loops


def _column(loop: tuple[list[str], list[str]] | None, *tags: str) -> list[str | None] | None:
    """The values of a loop's column, with None where the last row is cut short."""
    for tag in tags:
        if loop and tag in loop[0]:
            width = len(loop[0])
            found = _values(loop[1][loop[0].index(tag)::width])
            return found + [None] * (-(-len(loop[1]) // width) - len(found))
    return None


def _numbers(texts: list[str | None]) -> pa.Array:
    """Plain, finite decimal numbers; anything else is null."""
    column = pa.array(texts, pa.string())
    plain = pc.if_else(pc.match_substring_regex(column, NUMBER_PATTERN), column, None)
    try:
        numbers = pc.cast(pc.ascii_ltrim(plain, "+"), pa.float64())
    except pa.ArrowInvalid:  # a number too large for a double
        numbers = pa.array([t and float(t) for t in plain.to_pylist()], pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None)


def read_batch(contents: pa.Array) -> pa.StructArray:
    """The fields of ``CONTENT_TYPE`` for each file; a null file counts as empty."""
    last = lambda single, tags: max((single[t] for t in tags if t in single), default=(0, None))[1]
    flagged, blocks, ops, row_ends = [], [], [], [0]
    texts: dict[str, list] = {name: [] for name in (*TEXT_TAGS, *NUMBER_TAGS)}
    sites: dict[str, list] = {name: [] for name in SITE_COLUMNS}
    for content in contents.to_pylist():
        text = (content or b"").decode("utf-8", "replace").removeprefix("\ufeff").replace("\r", "")
        block, single, loops = read_tokens(text)
        flagged.append(text.startswith(WARNING_MARKER))
        blocks.append(block)
        for name, tags in (*TEXT_TAGS.items(), *NUMBER_TAGS.items()):
            texts[name].append(last(single, tags))
        listed = _column(next((loop for loop in loops if not set(SYMOP_TAGS).isdisjoint(loop[0])), None), *SYMOP_TAGS)
        ops.append([op for op in ([last(single, SYMOP_TAGS)] if listed is None else listed) if op is not None])
        loop = next((loop for loop in loops if SITE_COLUMNS["x"] in loop[0]), None)
        rows = -(-len(loop[1]) // len(loop[0])) if loop else 0
        row_ends.append(row_ends[-1] + rows)
        for name, tag in SITE_COLUMNS.items():
            sites[name].extend(_column(loop, tag) or [None] * rows)
    groups = [None if v is None else re.sub(r"\s", "", v) for v in texts["space_group"]]
    columns = {name: _numbers(values) if name in _SITE_NUMBERS else pa.array(values, pa.string()) for name, values in sites.items()}
    columns["occupancy"] = pc.fill_null(columns["occupancy"], 1.0)
    fields = {"flagged": pa.array(flagged, pa.bool_()), "block": pa.array(blocks, pa.string())}
    fields |= {name: pa.array(groups if name == "space_group" else texts[name], pa.string()) for name in TEXT_TAGS}
    fields |= {name: _numbers(texts[name]) for name in NUMBER_TAGS}
    fields["symops"] = pa.array(ops, pa.list_(pa.string()))
    fields["site_rows"] = pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def read_in_slices(contents: pa.Array) -> pa.StructArray:
    """``read_batch`` for a batch of any size: only one slice of it is held as Python objects at a time."""
    return pa.concat_arrays([read_batch(contents.slice(at, SLICE_FILES)) for at in range(0, max(1, len(contents)), SLICE_FILES)])


def cif_content(content: Column) -> Column:
    """What a file's bytes say, as a struct of ``CONTENT_TYPE``."""
    def read(contents: pa.Array) -> pa.Array:
        return read_in_slices(contents)
    return F.arrow_udf(read, CONTENT_TYPE)(content)


def missing_cell_tags(cell: dict[str, Column]) -> Column:
    """The tags of those cell parameters that have no number."""
    return F.filter(F.array(*[F.when(cell[name].isNull(), F.lit(tag)) for name, tag in CELL_TAGS.items()]), lambda t: t.isNotNull())


def volume_radicand(alpha: Column, beta: Column, gamma: Column) -> Column:
    """1 - cos^2(a) - cos^2(b) - cos^2(g) + 2 cos(a) cos(b) cos(g), angles in degrees."""
    ca, cb, cg = (F.cos(F.radians(x)) for x in (alpha, beta, gamma))
    return F.lit(1.0) - ca * ca - cb * cb - cg * cg + F.lit(2.0) * ca * cb * cg


def cell_volume(a: Column, b: Column, c: Column, radicand: Column) -> Column:
    return F.when(radicand > 0, a * b * c * F.sqrt(radicand))
