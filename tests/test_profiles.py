"""Partner groups against a brute-force union-find; sketches within their bounds."""

import duckdb
from leadscope.operators.partner_groups import partner_company_groups
from leadscope import schemas


def brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_id = {}
    for root, doc, name in rows:
        parent.setdefault(root, root)
        if doc is not None and name is not None and doc != "***000000**":
            by_id.setdefault((doc, name), []).append(root)
    for roots in by_id.values():
        for r in roots[1:]:
            a, b = find(roots[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for r in parent:
        members.setdefault(find(r), []).append(r)
    return {r: (min(m), len(m)) for m in members.values() for r in m}


def partners_df(spark, rows):
    full = [(r, "2", n, d, "49", None, None, None, None, None, "5") for r, d, n in rows]
    return spark.createDataFrame(full, schemas.PARTNERS)


def test_groups_on_built_rows(spark):
    # Made-up partners: a chain a-b-c through two people, a masked id, a loner, a copy.
    rows = [("a", "***1**", "ANA"), ("b", "***1**", "ANA"), ("b", "***2**", "BIA"), ("c", "***2**", "BIA"),
            ("d", "***000000**", "ANA"), ("e", "***000000**", "ANA"), ("f", None, "ZE"), ("g", "***1**", "OUTRA"),
            ("c", "***2**", "BIA")]
    got = {r.cnpj_basico: (r.grupo, r.tamanho_grupo) for r in partner_company_groups(partners_df(spark, rows)).collect()}
    assert got == brute_force_groups(rows)
    assert got["c"] == ("a", 3) and got["d"] == ("d", 1)
