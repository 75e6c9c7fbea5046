"""Conform a DataFrame to a column contract.

Each contract column present in the input (matched ignoring case) is cast to its
contract type and renamed to the contract spelling; each absent one is added as a
typed NULL. Everything happens in one ``select``, so Catalyst folds the casts
into the scan's projection and drops the ones that change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class AmbiguousColumnError(ValueError):
    """Two input columns match one contract column when case is ignored."""


def _contract_fields(contract: T.StructType | list[tuple[str, T.DataType]]) -> list[tuple[str, T.DataType]]:
    if isinstance(contract, T.StructType):
        return [(f.name, f.dataType) for f in contract.fields]
    return list(contract)


def match_columns(columns: list[str], contract_names: list[str]) -> dict[str, str | None]:
    """Map each contract name to the one input column equal to it ignoring case, or None."""
    by_lower: dict[str, list[str]] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), []).append(c)
    out: dict[str, str | None] = {}
    for name in contract_names:
        found = by_lower.get(name.lower(), [])
        if len(found) > 1:
            raise AmbiguousColumnError(f"columns {found} all match contract column {name!r}")
        out[name] = found[0] if found else None
    return out


def cast_column(df: DataFrame, name: str, data_type: T.DataType, strict: bool = False) -> Column:
    """The column ``name`` cast to ``data_type``: ``try_cast`` (bad values become NULL) or strict ``cast``."""
    c = F.col(f"`{name}`")
    if df.schema[name].dataType == data_type:
        return c
    return c.cast(data_type) if strict else c.try_cast(data_type)


def missing_column(data_type: T.DataType) -> Column:
    """A typed NULL for a contract column the input lacks."""
    return F.lit(None).cast(data_type)


def conform_schema(
    df: DataFrame,
    contract: T.StructType | list[tuple[str, T.DataType]],
    *,
    strict: bool = False,
    only_contract: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Cast present contract columns, add absent ones, keep all rows.

    By default other input columns stay in place and missing contract columns are
    appended in contract order. With ``only_contract`` the output is exactly the
    columns in ``keep`` (copied as they are) followed by the contract columns in
    contract order. Applying the function to its own output changes nothing.
    """
    fields = _contract_fields(contract)
    keep = keep or []
    matched = match_columns([c for c in df.columns if c not in keep], [n for n, _ in fields])
    exprs: dict[str, Column] = {}
    for name, dtype in fields:
        src = matched[name]
        exprs[name] = (
            cast_column(df, src, dtype, strict).alias(name) if src is not None else missing_column(dtype).alias(name)
        )
    if only_contract:
        return df.select(*[F.col(f"`{k}`") for k in keep], *exprs.values())
    used = {v for v in matched.values() if v is not None}
    by_source = {src: name for name, src in matched.items() if src is not None}
    out: list[Column] = []
    for c in df.columns:
        if c in used:
            out.append(exprs[by_source[c]])
        else:
            out.append(F.col(f"`{c}`"))
    out.extend(exprs[name] for name, _ in fields if matched[name] is None)
    return df.select(*out)


def add_missing_columns(df: DataFrame, contract: T.StructType | list[tuple[str, T.DataType]]) -> DataFrame:
    """Append each contract column absent from ``df`` (ignoring case) as a typed NULL."""
    fields = _contract_fields(contract)
    matched = match_columns(df.columns, [n for n, _ in fields])
    extra = [missing_column(t).alias(n) for n, t in fields if matched[n] is None]
    return df.select("*", *extra) if extra else df


def cast_columns(
    df: DataFrame, contract: T.StructType | list[tuple[str, T.DataType]], strict: bool = False
) -> DataFrame:
    """Cast each contract column present in ``df`` in place, renaming it to the contract spelling."""
    fields = dict(_contract_fields(contract))
    matched = match_columns(df.columns, list(fields))
    by_source = {src: name for name, src in matched.items() if src is not None}
    return df.select(
        *[
            cast_column(df, c, fields[by_source[c]], strict).alias(by_source[c]) if c in by_source else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
