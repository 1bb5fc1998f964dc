"""Column expressions shared by the operators; all run JVM-side."""

from autowatch.functions.columns import (
    SortSpec, asc, desc, hash_rank, member_list, ordering_struct,
    parse_compact_date, parse_us_date, percent_encode, year_int,
)

__all__ = ["SortSpec", "asc", "desc", "hash_rank", "member_list", "ordering_struct",
           "parse_compact_date", "parse_us_date", "percent_encode", "year_int"]
