"""SQL expression builders for extracting text from a flattened page.

These functions return SQL strings because the field rules nest around a hundred array functions,
which Spark parses far faster than it builds them through individual Column API calls. A path such
as ``td[3]/b`` is relative to a table row, or matches at any depth within it if prefixed with
``//``. By default, expressions read the ``cells`` array, which holds the current row's nodes.
"""

from __future__ import annotations

import re

from docketry.extraction.markup import MAX_PATH_STEPS


def is_at_path(path: str) -> str:
    """Check whether node ``n`` matches the path. Cheap depth and tag checks exclude most nodes."""
    steps = path.removeprefix("//").split("/")
    if len(steps) > MAX_PATH_STEPS:
        raise ValueError(f"{path} has over {MAX_PATH_STEPS} steps; raise PATH_STEPS")
    pattern = "/".join(
        re.escape(step) if "[" in step else rf"{step}\[\d+\]" for step in steps
    )
    depth_condition = f"n.depth {'>=' if path.startswith('//') else '='} {len(steps)}"
    return f"({depth_condition} AND n.tag = '{steps[-1].partition('[')[0]}' AND n.path RLIKE r'/{pattern}$')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def row_nodes(row: str) -> str:
    """Return a row's nodes, with depths relative to that row."""
    node_slice = f"slice(nodes, {row}.start, {row}.size)"
    relative_node = (
        f"struct(n.tag, n.path, n.text, n.href, n.row, n.depth - {row}.depth AS depth)"
    )
    return f"if({row}.depth = 0, {node_slice}, transform({node_slice}, n -> {relative_node}))"


def rows_of_table(table_number: int | str, tag: str = "tr") -> str:
    """Return the rows of every table that is the n-th table child of its parent."""
    return let(
        "wanted",
        str(table_number),
        f"filter(rows, r -> r.table_no = wanted AND r.tag = '{tag}')",
    )


def map_rows(rows: str, value: str, where: str = "true") -> str:
    """Evaluate ``value`` for each row matching ``where``. Both may use ``row`` and ``cells``."""
    row_value = let("cells", row_nodes("row"), f"CASE WHEN {where} THEN {value} END")
    return f"array_compact(transform({rows}, row -> {row_value}))"


def named_struct(**fields: str) -> str:
    """Build a struct from the named expressions."""
    return "struct({})".format(
        ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
    )


def texts_where(condition: str, cells: str = "cells") -> str:
    """Return the text of each node ``n`` that satisfies the condition."""
    return f"filter({cells}, n -> {condition} AND n.text IS NOT NULL).text"


def texts(path: str, cells: str = "cells") -> str:
    """Return the direct text nodes of the elements at the path."""
    return texts_where(is_at_path(path), cells)


def cell_texts(cell: str, direct: bool = True) -> str:
    """Return all text in a cell such as ``th[2]``, omitting direct text if ``direct`` is false."""
    matching_children = f"filter(row.children, c -> c.step = '{cell}')"
    cell_nodes = (
        f"flatten(transform({matching_children}, c -> slice(nodes, c.start, c.size)))"
    )
    return texts_where("true" if direct else "n.depth > row.depth + 1", cell_nodes)


def hrefs_where(condition: str, cells: str = "cells") -> str:
    """Return the href of each link ``n`` that satisfies the condition."""
    return f"filter({cells}, n -> n.href IS NOT NULL AND {condition}).href"


def hrefs(path: str) -> str:
    """Return the hrefs of the links at the path."""
    return hrefs_where(is_at_path(path))


def has_element(path: str) -> str:
    """Check whether an element marker (a node with null text) exists at the path."""
    return f"exists(cells, n -> n.text IS NULL AND {is_at_path(path)})"


def texts_after(cell: str, tag: str) -> str:
    """Return the cell's direct text nodes after its first ``tag`` child, or null without one."""
    first_tag_position = (
        "int(nullif(array_position(transform(run, text -> text IS NULL), true), 0))"
    )
    return let(
        "run",
        _texts_with_tag_placeholders(cell, tag),
        f"array_compact(slice(run, {first_tag_position}, size(run)))",
    )


def text_after_each(cell: str, tag: str) -> str:
    """Return the cell's first direct text node after each ``tag`` child."""
    follows_tag = "text IS NOT NULL AND i > 0 AND get(run, i - 1) IS NULL"
    return let(
        "run",
        _texts_with_tag_placeholders(cell, tag),
        f"filter(run, (text, i) -> {follows_tag})",
    )


def element_after_each(cell: str, tag: str, target_tag: str) -> str:
    """Return the text nodes of the cell's first ``target_tag`` child after each ``tag`` child."""
    matches_either_tag = " OR ".join(
        is_at_path(f"{cell}/{child}") for child in (tag, target_tag)
    )
    children = f"filter(cells, n -> n.text IS NULL AND ({matches_either_tag}))"
    follows_tag = f"n.tag = '{target_tag}' AND get(run, i - 1).tag = '{tag}'"
    target_paths = let("run", children, f"filter(run, (n, i) -> {follows_tag}).path")
    is_target = (
        f"{is_at_path(f'{cell}/{target_tag}')} AND array_contains(chosen, n.path)"
    )
    return let("chosen", target_paths, texts_where(is_target))


def _texts_with_tag_placeholders(cell: str, tag: str) -> str:
    """Return the cell's direct text nodes in order, with a null for each ``tag`` child."""
    return f"filter(cells, n -> if(n.text IS NULL, {is_at_path(f'{cell}/{tag}')}, {is_at_path(cell)})).text"


def join_text(values: str) -> str:
    """Join the strings with single spaces, without trimming. Return null if there are none."""
    # Each value is prefixed with a space, so the split has a second element only if a value exists.
    return f"get(split(concat_ws(' ', '', {values}), ' ', 2), 1)"


def first_text(*alternatives: str) -> str:
    """Return the first string of the first non-empty array."""
    return "coalesce({})".format(
        ", ".join(f"get({values}, 0)" for values in alternatives)
    )


def extract_all_matches(text: str, pattern: str) -> str:
    """Extract the first capture group from every match of the pattern."""
    return f"regexp_extract_all({text}, r'{pattern}', 1)"


def labelled_value(values: str, label_pattern: str) -> str:
    """Extract and join the text after ``label_pattern`` in each value; null if none matches."""
    text_after_label = extract_all_matches("text", f"(?sU){label_pattern}(.*)")
    return join_text(f"flatten(transform({values}, text -> {text_after_label}))")


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return rf"regexp_extract({text}, r'(?sU)\S(?:.*\S)?', 0)"


def title_case(text: str) -> str:
    """Title-case the text, treating any non-letter as a word boundary: O'NEIL becomes O'Neil."""
    tokens = extract_all_matches(text, r"(\p{L}+|\P{L}+)")
    capitalized = r"if(run RLIKE r'^\p{L}', concat(upper(left(run, 1)), lower(substr(run, 2))), run)"
    return f"array_join(transform({tokens}, run -> {capitalized}), '')"
