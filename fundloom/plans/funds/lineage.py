"""Fund lineage: group the codes that identify the same scheme across renames and code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.functions.text import trim_whitespace
from fundloom.operators.components import find_connected_components
from fundloom.operators.joins import join_skewed


def build_fund_families(master: DataFrame) -> DataFrame:
    """Assign each fund code to a family: a connected component of codes linked by shared scheme names.

    Name matching ignores case and surrounding whitespace. A family is identified by its lowest code, and its
    `current_code` comes from its latest master row.
    """
    with_code = master.where("amfi_code IS NOT NULL")
    names = (
        with_code.selectExpr(
            "amfi_code", f"lower({trim_whitespace('scheme_name')}) AS name"
        )
        .where("name != ''")
        .distinct()
    )
    # Linking each code to the lowest code with the same name gives the same components as linking all pairs.
    edges = join_skewed(
        names, names.groupBy("name").agg(*exprs("min(amfi_code) AS lowest")), ["name"]
    ).drop("name")
    members = (
        with_code.groupBy("amfi_code")
        .agg(*exprs("max(line_no) AS last_line"))
        .join(
            find_connected_components(edges).toDF("amfi_code", "root"),
            "amfi_code",
            "left",
        )
        .selectExpr(
            "amfi_code", "last_line", "coalesce(root, amfi_code) AS family_code"
        )
    )
    summaries = members.groupBy("family_code").agg(
        *exprs(
            "count(*) AS family_size", "max_by(amfi_code, last_line) AS current_code"
        )
    )
    return join_skewed(members, summaries, ["family_code"]).select(
        "amfi_code", "family_code", "family_size", "current_code"
    )
