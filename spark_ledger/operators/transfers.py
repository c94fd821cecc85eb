"""Transfers between one owner's accounts.

A row is a transfer when another row has the same instant, another account
and the opposite amount.  The test is existence, not pairing, and zero
matches zero.

Instead of a self-join, which is quadratic when many rows share an instant
and amount, the rows are first reduced to the smallest and largest account
number on each side of an (instant, size of amount), where an account's number
is a 64-bit hash of its name.  Numbers, unlike text, are reduced in a hash
aggregation; it combines map-side, so a hot instant costs nothing extra.  Each
row then looks up the other side of its instant and size.  Rows of instants
and sizes that very many rows share stay where they are, see ``lookup``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.operators.lookup import join_lookup, unused_name


def _account_number(account: Column) -> Column:
    """The same number for the same account; NULL for none."""
    return F.when(account.isNotNull(), F.xxhash64(account.cast("string")))


def flag_transfers(df: DataFrame, time_col: str, account_col: str, amount_col: str,
                   flag_col: str = "is_transfer", by: Sequence[str] = (),
                   counterparts: DataFrame | None = None) -> DataFrame:
    """Add a non-NULL boolean ``flag_col``; the row count is unchanged.

    ``by`` optionally separates owners, so rows of different owners never
    pair up.  ``counterparts`` are the rows searched for a counterpart
    (``df`` itself by default); since only existence counts, any relation
    with the same (instant, account, amount) set will do, such as a narrow
    scan of the lines ``df`` was derived from.
    """
    source = df if counterparts is None else counterparts
    amount, account = F.col(amount_col), _account_number(F.col(account_col))
    size, sides, count = (unused_name(n, df) for n in ("_size", "_sides", "_lines"))
    # A row without amount stands on both sides, as it can only pair up with others of its kind.
    into, out_of = F.when(amount >= 0, account), F.when(amount <= 0, account)
    bounds = (
        source.where(F.col(time_col).isNotNull() & amount.isNotNull())
        .groupBy(*by, time_col, F.abs(amount).alias(size))
        .agg(F.count("*").alias(count), F.min(into).alias("a"), F.max(into).alias("b"), F.min(out_of).alias("c"), F.max(out_of).alias("d"))
        .select(*by, time_col, size, count, F.struct("a", "b", "c", "d").alias(sides))
    )
    found = join_lookup(df.withColumn(size, F.abs(amount)), bounds, [*by, time_col, size], count)
    other = lambda below, above: F.when(amount > 0, F.col(sides)[below]).otherwise(F.col(sides)[above])
    flag = F.coalesce((other("c", "a") != account) | (other("d", "b") != account), F.lit(False))
    return found.withColumn(flag_col, flag).drop(size, sides)


def flag_gathered_transfers(df: DataFrame, time_col: str, account_col: str, amount_col: str, size_col: str,
                            flag_col: str = "is_transfer") -> DataFrame:
    """As ``flag_transfers``, for rows dealt out by ``time_col`` and ``size_col``, the size of the amount.

    They stay in their tasks, so no instant and size may have very many rows.
    """
    amount, account = F.col(amount_col), _account_number(F.col(account_col))
    together = Window.partitionBy(time_col, size_col)
    into, out_of = F.when(amount >= 0, account), F.when(amount <= 0, account)
    other = lambda bound: F.when(amount > 0, bound(out_of).over(together)).otherwise(bound(into).over(together))
    found = (other(F.min) != account) | (other(F.max) != account)
    return df.withColumn(flag_col, F.col(time_col).isNotNull() & F.coalesce(found, F.lit(False)))


def transfer_keys(df: DataFrame, key_col: str, time_col: str, account_col: str,
                  amount_col: str) -> DataFrame:
    """Distinct keys of the rows that are transfers."""
    return (
        flag_transfers(df.select(key_col, time_col, account_col, amount_col),
                       time_col, account_col, amount_col, "_is_transfer")
        .where("_is_transfer")
        .select(key_col)
        .distinct()
    )
