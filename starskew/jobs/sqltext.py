"""Pieces of DuckDB SQL shared by the statements that check the jobs.

DuckDB's own ``hash`` differs from Spark's, so the key hash code is spelled out:
32-bit Murmur3 with seed 42 over the UTF-8 bytes, four-byte little-endian
words first, then each leftover byte as its own sign-extended word, then the
usual finish with the byte length; widened and made absolute; NULL gives 42.
"""

from __future__ import annotations

_M32 = 4294967296


def _rotl(x: str, r: int) -> str:
    return f"((({x}) * {1 << r}) % {_M32} + ({x}) // {1 << (32 - r)})"


def _mix_k(k: str) -> str:
    k1 = f"(({k}) * 3432918353) % {_M32}"
    return f"(({_rotl(k1, 15)}) * 461845907) % {_M32}"


def _mix_h(h: str, k: str) -> str:
    x = f"xor({h}, {k})"
    return f"(({_rotl(x, 13)}) * 5 + 3864292196) % {_M32}"


def spark_hash_code(col: str) -> str:
    """DuckDB expression equal to Spark's ``abs(cast(hash(col) as bigint))`` for text."""
    b = f"list_transform(range(octet_length(encode({col}))), lambda i: ('0x' || substr(hex(encode({col})), 2 * i + 1, 2))::HUGEINT)"
    words = (
        "list_concat("
        "list_transform(range(len(b) // 4), lambda i: b[4 * i + 1] + b[4 * i + 2] * 256 + b[4 * i + 3] * 65536 + b[4 * i + 4] * 16777216), "
        "list_transform(range((len(b) // 4) * 4, len(b)), lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1] + 4294967040 ELSE b[i + 1] END))"
    )
    body = f"list_reduce({words}, lambda h, k: {_mix_h('h', _mix_k('k'))}, 42::HUGEINT)"
    h0 = f"xor(({body}), len(b)::HUGEINT)"
    h1 = f"xor({h0}, {h0} // 65536)"
    h2 = f"(({h1}) * 2246822507) % {_M32}"
    h3 = f"xor({h2}, ({h2}) // 8192)"
    h4 = f"(({h3}) * 3266489909) % {_M32}"
    h5 = f"xor({h4}, ({h4}) // 65536)"
    expr = f"(SELECT least(h, {_M32} - h) FROM (SELECT {h5} AS h FROM (SELECT {b} AS b)))"
    return f"CAST(CASE WHEN {col} IS NULL THEN 42 ELSE {expr} END AS BIGINT)"


# The latest partition: greatest (load_year, load_month), NULL month lowest.
LATEST_FACT = """
SELECT * FROM fact_pos_txn
WHERE load_year = (SELECT max(load_year) FROM fact_pos_txn)
  AND load_month IS NOT DISTINCT FROM (
      SELECT max(load_month) FROM fact_pos_txn
      WHERE load_year = (SELECT max(load_year) FROM fact_pos_txn))
"""


# The retail specification read as SQL: each output attribute with the join
# that fetches it. ``{match}`` is filled with a key comparison, ``{how}`` with
# the join type.
_ENRICH_JOINS = """
{how} JOIN (SELECT * FROM dim_store WHERE is_active = 'Y') st ON {st}
{how} JOIN (SELECT * FROM dim_product WHERE is_current = 'Y') pr ON {pr}
{how} JOIN dim_customer cu ON {cu}
{how} JOIN dim_promo pm ON {pm}
{how} JOIN dim_store st_all ON {st_all}
"""

ENRICH_OUTPUTS = (
    "st.store_name AS store_name, st.region_name AS region_name, pr.brand AS brand, pr.category AS category, "
    "cu.loyalty_tier AS loyalty_tier, pm.promo_name AS promo_name, pm.discount_pct AS discount_pct, "
    "f.channel AS channel, st_all.store_name AS store_name_any_status"
)


def _match(a: str, b: str, mode: str) -> str:
    if mode == "safe":
        return f"{a} IS NOT DISTINCT FROM {b}"
    return f"coalesce({a}, 'MISSING') = coalesce({b}, 'MISSING')"


def enrichment_sql(fact_sql: str = LATEST_FACT, mode: str = "safe", how: str = "LEFT", keep: str = "") -> str:
    """The plain star join of the retail specification over ``fact_sql`` rows."""
    joins = _ENRICH_JOINS.format(
        how=how,
        st=_match("f.store_code", "st.store_code", mode),
        pr=_match("f.product_code", "pr.product_code", mode),
        cu=_match("f.customer_code", "cu.customer_code", mode),
        pm=_match("f.promo_code", "pm.promo_code", mode),
        st_all=_match("f.store_code", "st_all.store_code", mode),
    )
    head = f"{keep}, " if keep else ""
    return f"SELECT {head}{ENRICH_OUTPUTS}\nFROM ({fact_sql}) f{joins}"


def values_sql(cols, fact_sql: str = LATEST_FACT, hashed: bool = True, group_cols=()) -> str:
    """Rows ``(group..., column_name, value)``: hash codes of keys or measures as doubles.

    Codes are computed once per distinct text and joined back. Measures drop NULLs.
    """
    g = "".join(f"{c}, " for c in group_cols)
    long = "\nUNION ALL\n".join(f"SELECT {g}'{c}' AS column_name, {c}::VARCHAR AS v FROM f" for c in cols) if hashed else (
        "\nUNION ALL\n".join(
            f"SELECT {g}'{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM f WHERE {c} IS NOT NULL" for c in cols
        )
    )
    if not hashed:
        return f"WITH f AS ({fact_sql}) SELECT * FROM ({long})"
    gl = "".join(f"l.{c}, " for c in group_cols)
    return f"""
WITH f AS ({fact_sql}),
long AS ({long}),
codes AS (SELECT v, {spark_hash_code('v')} AS code FROM (SELECT DISTINCT v FROM long))
SELECT {gl}l.column_name, c.code AS value FROM long l JOIN codes c ON l.v IS NOT DISTINCT FROM c.v
"""


def profile_sql(vals: str, group_cols=(), value_type: str = "BIGINT") -> str:
    """count, mean, stddev, min, exact quartiles, max, skewness and flag per column."""
    keys = ", ".join([*group_cols, "column_name"])
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM q.{k}" for k in [*group_cols, "column_name"])
    sel = ", ".join(f"s.{k}" for k in [*group_cols, "column_name"])
    return f"""
WITH vals AS ({vals}),
cnts AS (SELECT {keys}, value, count(*) AS cnt FROM vals GROUP BY ALL),
cum AS (SELECT {keys}, value, sum(cnt) OVER (PARTITION BY {keys} ORDER BY value) AS c,
               sum(cnt) OVER (PARTITION BY {keys}) AS n FROM cnts),
q AS (SELECT {keys}, min(value) FILTER (WHERE 4 * c >= n) AS p25, min(value) FILTER (WHERE 2 * c >= n) AS p50,
             min(value) FILTER (WHERE 4 * c >= 3 * n) AS p75 FROM cum GROUP BY ALL),
s AS (SELECT {keys}, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS min, max(value) AS max FROM vals GROUP BY ALL),
p AS (SELECT {sel}, s.count, s.mean, s.stddev, CAST(s.min AS {value_type}) AS min, CAST(q.p25 AS {value_type}) AS p25,
             CAST(q.p50 AS {value_type}) AS p50, CAST(q.p75 AS {value_type}) AS p75, CAST(s.max AS {value_type}) AS max
      FROM s JOIN q ON {on})
SELECT *, CASE WHEN p75 = p25 THEN NULL ELSE (CAST(p75 AS DOUBLE) + p25 - 2 * CAST(p50 AS DOUBLE)) / (CAST(p75 AS DOUBLE) - p25) END AS iqr_skewness,
       coalesce(abs(CASE WHEN p75 = p25 THEN NULL ELSE (CAST(p75 AS DOUBLE) + p25 - 2 * CAST(p50 AS DOUBLE)) / (CAST(p75 AS DOUBLE) - p25) END) > 0.5, false)
       OR coalesce(p75 = p25 AND max > p50, false) AS is_skewed
FROM p
"""


def quartile_bins_sql(vals: str, value_type: str) -> str:
    """Four bins per column between min, exact quartiles and max, with counts."""
    return f"""
WITH prof AS ({profile_sql(vals, value_type=value_type)}),
vals AS ({vals}),
b AS (SELECT v.column_name, CASE WHEN v.value < p.p25 THEN 1 WHEN v.value < p.p50 THEN 2
                                 WHEN v.value < p.p75 THEN 3 ELSE 4 END AS bin
      FROM vals v JOIN prof p USING (column_name)),
tally AS (SELECT column_name, bin, count(*) AS row_count FROM b GROUP BY ALL),
edges AS (SELECT column_name, count AS n, unnest([1, 2, 3, 4]) AS bin,
                 unnest([min, p25, p50, p75]) AS lower, unnest([p25, p50, p75, max]) AS upper FROM prof)
SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, CAST(e.lower AS {value_type}) AS lower,
       CAST(e.upper AS {value_type}) AS upper, coalesce(t.row_count, 0) AS row_count, e.n
FROM edges e LEFT JOIN tally t USING (column_name, bin)
"""
