"""Split a JSON array that is too large for a single task.

The file is read as pieces delimited by closing braces. Two running sums determine which braces end a top-level
array element: the quote count, which shows whether a brace is inside a string, and the bracket depth outside
strings. The pieces between two such braces are concatenated into a chunk (identified by the ``stretch`` column)
and parsed as a small standalone array. The file is a valid array if and only if every chunk is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import json_objects
from tillstream.plans.scratch import Scratch
from tillstream.plans.skew import TableProfile, skew_join
from tillstream.plans.windows import following, running_sum, sliced_window


def split_pieces(pieces_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert the output of ``read_pieces`` to the same rows that ``split_files`` returns for whole files."""
    pieces_df = scratch.keep(_with_nesting_stats(pieces_df))
    profile = TableProfile(pieces_df)
    chunks_df = scratch.keep(_parse_chunks(_assign_chunks(pieces_df, profile, scratch)))

    errors_df = (
        chunks_df.filter("elements IS NULL")
        .selectExpr("file_id", "file_name", "'not_array' AS problem")
        .distinct()
    )
    valid_df = skew_join(
        chunks_df,
        errors_df,
        ["file_name"],
        "left_anti",
        spread_by="stretch",
        profile=profile,
    )
    running_counts_df = sliced_window(
        valid_df,
        by=["file_name"],
        order=["stretch"],
        profile=TableProfile(chunks_df),
        reached=running_sum("size(elements)"),
    )
    items_df = (
        running_counts_df.selectExpr(
            "file_id", "file_name", "reached - size(elements) AS before", "elements"
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode(elements) AS (position, msg_value)"
        )
        .selectExpr(
            "file_id",
            "file_name",
            "before + position AS item_no",
            "msg_value",
            "if(msg_value IS NULL, 'not_object', NULL) AS problem",
        )
    )
    return items_df.unionByName(errors_df, allowMissingColumns=True)


def _with_nesting_stats(pieces_df: DataFrame) -> DataFrame:
    """Add each piece's ``bytes``, ``quotes`` and nesting depth change if it starts outside or inside a string."""

    def build_depth_delta_sql(starts_in_string: int) -> str:
        unquoted_sql = (
            f"array_join(filter(parts, (part, i) -> i % 2 = {starts_in_string}), '')"
        )
        return f"length(translate({unquoted_sql}, ']}}', '')) - length(translate({unquoted_sql}, '[{{', ''))"

    # Only brackets and unpaired quotes matter, so strip plain text, escapes and quote pairs around plain text.
    plain_char = r"""[^"\\\[\]{}]"""
    delimiters_sql = rf"""regexp_replace(concat(text, '}}'), r'(?:{plain_char}++|"{plain_char}*+")++|\\.', '')"""
    return pieces_df.selectExpr(
        "*", f"""split({delimiters_sql}, '"') AS parts"""
    ).selectExpr(
        "* EXCEPT (parts)",
        "octet_length(text) + 1 AS bytes",
        "size(parts) - 1 AS quotes",
        f"{build_depth_delta_sql(0)} AS from_outside",
        f"{build_depth_delta_sql(1)} AS from_inside",
    )


def _assign_chunks(
    pieces_df: DataFrame, profile: TableProfile, scratch: Scratch
) -> DataFrame:
    """Add ``stretch`` (zero-based chunk index), ``is_last`` (last piece in file) and ``is_broken`` (malformed file).

    The running sums are computed without the text column, which is joined back at the end.
    """
    window_args = {"by": ["file_name"], "order": ["place"], "profile": profile}
    quote_counts_df = sliced_window(
        pieces_df.drop("text"),
        **window_args,
        quoted=running_sum("quotes"),
        read=running_sum("bytes"),
        next=following("bytes"),
    )
    depths_df = sliced_window(
        scratch.keep(quote_counts_df),
        **window_args,
        depth=running_sum("if((quoted - quotes) % 2 = 0, from_outside, from_inside)"),
    )
    ends_element = "int(quoted % 2 = 0 AND depth = 1)"
    # An unmatched quote or bracket would turn the rest of the file into one chunk, but the final sums reveal it.
    # Each piece's stats include an appended closing brace, so a balanced file ends at depth -1.
    numbered_df = sliced_window(
        scratch.keep(depths_df), **window_args, ended=running_sum(ends_element)
    ).selectExpr(
        "file_name",
        "place",
        f"ended - {ends_element} AS stretch",
        "next IS NULL AS is_last",
        "next IS NULL AND (read = file_size OR quoted % 2 = 1 OR depth != -1) AS is_broken",
    )
    numbered_df = scratch.keep(numbered_df)
    malformed_df = numbered_df.filter("is_broken").select("file_name", "is_broken")
    flagged_df = skew_join(
        numbered_df.drop("is_broken"),
        malformed_df,
        ["file_name"],
        "left",
        spread_by="place",
    )
    return pieces_df.join(flagged_df, ["file_name", "place"])


def _parse_chunks(pieces_df: DataFrame) -> DataFrame:
    """Parse each chunk into ``elements`` with ``json_objects``. Chunks flagged ``is_broken`` are not reassembled."""
    sorted_pieces_sql = (
        "sort_array(collect_list(struct(place, text)) FILTER (WHERE is_broken IS NULL))"
    )
    chunks_df = pieces_df.groupBy("file_id", "file_name", "stretch").agg(
        F.expr(f"array_join({sorted_pieces_sql}.text, '}}') AS text"),
        F.expr("max(is_last) AS is_last"),
        F.expr("max(is_broken) AS is_broken"),
    )
    # A chunk from the middle of a file starts with a comma, so prepend a dummy object and drop it after parsing.
    array_sql = "if(is_broken, NULL, concat(if(stretch = 0, '', '[{}'), text, if(is_last, '', '}]'))) AS array_text"
    return (
        chunks_df.selectExpr("*", array_sql)
        .withColumn("elements", json_objects("array_text"))
        .selectExpr(
            "file_id",
            "file_name",
            "stretch",
            "slice(elements, if(stretch = 0, 1, 2), size(elements)) AS elements",
        )
    )
