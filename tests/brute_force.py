"""Literal day-by-day versions of the loads, in plain pandas, for comparison.

They follow the written daily rules one batch at a time, with no set-based
shortcuts, so the Spark jobs (which compute whole ranges in one pass) can be
checked against them on small tables.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd

AMOUNT = re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?$")


def clean_amount(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    t = text.strip(" ")
    if not AMOUNT.match(t):
        return None
    value = Decimal(t)
    if abs(value) >= Decimal(10) ** 8:
        return None
    return value.quantize(Decimal("0.01"))


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def _nulls_first(v):
    v = _none(v)
    return (0,) if v is None else (1, v)


def rental_key(row):
    """Ordering of rental rows: last_update, then a return date, then a copy; the
    remaining fields (NULL lowest) only break exact ties."""
    return (row["last_update"], _none(row["return_date"]) is not None,
            _none(row["inventory_id"]) is not None,
            *[_nulls_first(row[c]) for c in ("return_date", "inventory_id", "rental_date",
                                              "customer_id", "staff_id")])


def facts_day_by_day(payments: pd.DataFrame, rentals: pd.DataFrame, inventory: pd.DataFrame,
                     staff: pd.DataFrame, same_day: bool = False) -> pd.DataFrame:
    inv = {int(r.inventory_id): (int(r.film_id), int(r.store_id))
           for r in inventory.itertuples()}
    stf = {int(r.staff_id): int(r.store_id) for r in staff.itertuples()}
    loaded: dict[int, dict] = {}
    days = sorted(set(payments["batch_date"]) | set(rentals["batch_date"]))
    best: dict[int, dict] = {}
    for day in days:
        todays_rentals = rentals[rentals["batch_date"] == day]
        if same_day:
            best = {}
        for row in todays_rentals.to_dict("records"):
            rid = int(row["rental_id"])
            if rid not in best or rental_key(row) > rental_key(best[rid]):
                best[rid] = row
        batch = payments[payments["batch_date"] == day].to_dict("records")
        groups: dict[int, set] = {}
        for row in batch:
            if any(_none(row[c]) is None for c in ("payment_id", "customer_id", "rental_id")):
                continue
            amount = clean_amount(_none(row["amount"]))
            if amount is None:
                continue
            tup = (int(row["customer_id"]), int(row["staff_id"]), int(row["rental_id"]), amount,
                   row["payment_date"])
            groups.setdefault(int(row["payment_id"]), set()).add(tup)
        for pid, tups in groups.items():
            if len(tups) != 1 or pid in loaded:
                continue
            customer_id, staff_id, rental_id, amount, paid = next(iter(tups))
            rental = best.get(rental_id)
            if rental is None:
                continue
            inv_id = _none(rental["inventory_id"])
            if inv_id is None or int(inv_id) not in inv or staff_id not in stf:
                continue
            film_id, _ = inv[int(inv_id)]
            loaded[pid] = dict(payment_id=pid, customer_id=customer_id, film_id=film_id,
                               store_id=stf[staff_id], payment_date=paid, sale_amount=amount,
                               rental_date=rental["rental_date"],
                               return_date=_none(rental["return_date"]), insert_date=day)
    return pd.DataFrame(list(loaded.values()))


def customer_versions_day_by_day(built: pd.DataFrame, attrs: list[str]) -> pd.DataFrame:
    """Load each snapshot in date order against the latest stored version (NULL = NULL)."""
    latest: dict[int, tuple] = {}
    out = []
    for snap in sorted(set(built["snapshot_date"])):
        for row in built[built["snapshot_date"] == snap].to_dict("records"):
            tup = tuple(_none(row[a]) for a in attrs)
            cid = int(row["customer_id"])
            if latest.get(cid) != tup:
                latest[cid] = tup
                out.append(dict(customer_id=cid, **dict(zip(attrs, tup)), insert_date=snap))
    return pd.DataFrame(out)
