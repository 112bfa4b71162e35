"""DuckDB reference SQL for the exact (non-approximate) queries in ``quarterbook.queries.accounts``."""

from quarterbook.queries.common_sql import ASSESSED_LEDGER, CURRENT_LEDGER, total

_ROWS_WITH_ACCOUNT = f"SELECT * FROM ({CURRENT_LEDGER}) WHERE account IS NOT NULL"
_SAME_FILING = (
    "a.operator_id = b.operator_id AND a.ano = b.ano AND a.trimestre = b.trimestre"
)


def _is_descendant(descendant: str, ancestor: str) -> str:
    return f"starts_with({descendant}.account, {ancestor}.account) AND {descendant}.account <> {ancestor}.account"


def _account_totals(condition: str = "true") -> str:
    return f"""
    SELECT operator_id, ano, trimestre, account, {total("valor_despesas")} AS amount, count(*) AS n
    FROM ({_ROWS_WITH_ACCOUNT}) WHERE {condition} GROUP BY ALL
    """


_IS_CLAIM = """
descricao ILIKE '%despesa%' AND descricao ILIKE '%evento%' AND descricao ILIKE '%sinistro%'
"""

CLAIMS_EXPENSE_TOTALS = f"""
WITH claims AS ({_account_totals(_IS_CLAIM)}),
marked AS (
    SELECT *, NOT EXISTS (FROM claims b WHERE {_SAME_FILING} AND {_is_descendant("a", "b")}) AS topmost
    FROM claims a)
SELECT operator_id, ano, trimestre, {total("amount", "topmost")} AS claims_total,
       sum(amount) AS all_levels_total, sum(n)::BIGINT AS claims_rows
FROM marked GROUP BY ALL
"""

LEAF_EXPENSE_TOTALS = f"""
WITH accounts AS ({_account_totals()}),
marked AS (
    SELECT *, NOT EXISTS (FROM accounts b WHERE {_SAME_FILING} AND {_is_descendant("b", "a")}) AS leaf
    FROM accounts a)
SELECT operator_id, ano, trimestre, account[1] AS account_class,
       count(*) FILTER (WHERE leaf) AS leaf_accounts, {total("amount", "leaf")} AS leaf_total,
       sum(amount) AS all_levels_total
FROM marked GROUP BY ALL
"""

ACCOUNT_ROLLUP_CHECK = f"""
WITH accounts AS ({_account_totals()}),
children AS (
    SELECT a.operator_id, a.ano, a.trimestre, a.amount,
           arg_max(b.account, length(b.account)) AS account
    FROM accounts a JOIN accounts b ON {_SAME_FILING} AND {_is_descendant("a", "b")}
    GROUP BY a.operator_id, a.ano, a.trimestre, a.account, a.amount)
SELECT operator_id, ano, trimestre, account, p.amount AS own_total, sum(c.amount) AS children_total,
       count(*) AS child_count, own_total - children_total AS difference
FROM accounts p JOIN children c USING (operator_id, ano, trimestre, account)
GROUP BY operator_id, ano, trimestre, account, p.amount HAVING difference <> 0
"""

BALANCE_CONTINUITY = f"""
WITH balances AS (
    SELECT operator_id, ano, trimestre, account,
           CASE WHEN count(opening) = count(*) THEN sum(opening) END AS opened,
           CASE WHEN count(closing) = count(*) THEN sum(closing) END AS closed
    FROM ({_ROWS_WITH_ACCOUNT}) GROUP BY ALL)
SELECT operator_id, ano, a.trimestre, account, a.opened AS opening_balance,
       b.closed AS previous_closing, a.opened - b.closed AS difference
FROM balances a JOIN balances b USING (operator_id, ano, account)
WHERE b.trimestre = a.trimestre - 1 AND a.opened <> b.closed
"""

ACCOUNT_TREE = f"""
WITH accounts AS (
    SELECT DISTINCT operator_id, account FROM ({ASSESSED_LEDGER})
    WHERE operator_id IS NOT NULL AND account IS NOT NULL),
pairs AS (
    SELECT operator_id, a.account, b.account AS ancestor
    FROM accounts a JOIN accounts b USING (operator_id) WHERE {_is_descendant("a", "b")}),
above AS (
    SELECT operator_id, account, arg_max(ancestor, length(ancestor)) AS parent_account,
           arg_min(ancestor, length(ancestor)) AS root, count(*) AS steps
    FROM pairs GROUP BY ALL),
below AS (
    SELECT operator_id, ancestor AS account, count(*) AS members,
           count(*) FILTER (WHERE (operator_id, pairs.account) NOT IN (
               SELECT (operator_id, ancestor) FROM pairs)) AS leaves
    FROM pairs GROUP BY operator_id, ancestor)
SELECT operator_id, account, parent_account, coalesce(root, account) AS root_account,
       coalesce(steps, 0)::INTEGER AS depth, coalesce(members, 0) AS descendants,
       coalesce(leaves, 0) AS leaves_below
FROM accounts LEFT JOIN above USING (operator_id, account)
LEFT JOIN below USING (operator_id, account)
"""
