"""A plain reading of the batch rules: one batch after another, one change after another, over small tables."""

from collections import Counter, defaultdict
from types import SimpleNamespace

from tempora.schemas import SPECS

PHASES = [
    ("users", "insert"), ("users", "update"), ("orders", "insert"), ("items", "insert"),
    ("orders", "update"), ("orders", "drop"), ("items", "update"), ("items", "drop"),
]
PARENTS = {"orders": ("users", "user_id"), "items": ("orders", "order_id")}


def read_batches(stored, feeds, prices):
    """Apply all batches to the stored versions; tables are lists of dicts by name.

    Gives the final ``histories``, the ``refused`` changes, every version's ``moves`` and the ``repriced`` items.
    """
    spec = {s.name: s for s in SPECS}
    versions = {name: {v["id"]: dict(v) for v in rows} for name, rows in stored.items()}
    entities = {name: defaultdict(list) for name in versions}
    for name, rows in versions.items():
        for v in rows.values():
            entities[name][v["entity_id"]].append(v)
    out = SimpleNamespace(refused=[], moves=[], repriced=[])
    current = lambda name, key: [v for v in entities[name].get(key, []) if v["valid_until"] is None]

    def move(name, v, action, at, cause):
        out.moves.append({"table_name": spec[name].history, "id": v["id"], "action": action, "batch_at": at, "entity_id": v["entity_id"], "cause": cause})

    def open_version(name, values, at, cause):
        v = {c: values.get(c) for c in spec[name].columns}
        v |= {"id": max(versions[name], default=0) + 1, "valid_from": at, "valid_until": None}
        versions[name][v["id"]] = v
        entities[name][v["entity_id"]].append(v)
        move(name, v, "opened", at, cause)

    def close(name, v, at, cause):
        v["valid_until"] = at
        move(name, v, "closed", at, cause)

    def refusal(name, c):
        if c["op"] == "insert":
            if entities[name].get(c["entity_id"]):
                return "entity_exists"
            if name in PARENTS and not current(PARENTS[name][0], c[PARENTS[name][1]]):
                return "parent_not_current"
            return "unknown_product" if name == "items" and c["product_id"] not in prices else None
        if not current(name, c["entity_id"]):
            return "not_current"
        return "unknown_product" if c["op"] == "update" and c.get("product_id") is not None and c["product_id"] not in prices else None

    def apply(name, c, at):
        if c["op"] == "insert":
            return open_version(name, c | {"unit_price": prices.get(c.get("product_id"))}, at, "insert")
        before = current(name, c["entity_id"])
        for v in before:
            close(name, v, at, c["op"])
        if c["op"] == "update":
            base = max(before, key=lambda v: v["id"])
            new = base | {k: c[k] for k in spec[name].mutable if c[k] is not None}
            if c.get("product_id") is not None:
                new["unit_price"] = prices[c["product_id"]]
                old = base["unit_price"]
                out.repriced.append({
                    "change_id": c["change_id"], "batch_at": at, "item_id": c["entity_id"], "old_product_id": base["product_id"], "new_product_id": c["product_id"],
                    "old_unit_price": old, "new_unit_price": new["unit_price"], "price_change": None if old is None else new["unit_price"] - old,
                })
            open_version(name, new, at, "update")
        elif name == "orders":
            for v in [v for v in versions["items"].values() if v["valid_until"] is None and v["order_id"] == c["entity_id"]]:
                close("items", v, at, "cascade")

    for at in sorted({c["batch_at"] for rows in feeds.values() for c in rows}):
        valid = defaultdict(list)
        for name, rows in feeds.items():
            batch = {c["change_id"]: c for c in rows if c["batch_at"] == at}.values()
            copies = Counter((c["op"], c["entity_id"]) for c in batch)
            for c in batch:
                invalid = c["entity_id"] is None or (name, c["op"]) not in PHASES
                reason = "invalid_change" if invalid else "duplicate_change" if copies[c["op"], c["entity_id"]] > 1 else None
                if reason:
                    out.refused.append(c | {"table_name": spec[name].feed, "reason": reason})
                else:
                    valid[name, c["op"]].append(c)
        for name, op in PHASES:
            for c in sorted(valid[name, op], key=lambda c: c["entity_id"]):
                reason = refusal(name, c)
                if reason:
                    out.refused.append(c | {"table_name": spec[name].feed, "reason": reason})
                else:
                    apply(name, c, at)
    out.histories = {name: list(rows.values()) for name, rows in versions.items()}
    return out
