"""DuckDB equivalents of the graph queries that have exact results."""

ACCOUNT_FLOW_COMPONENTS = """
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT debit_account_rk AS account_rk, credit_account_rk AS other FROM ft_posting_f
        UNION SELECT credit_account_rk, debit_account_rk FROM ft_posting_f),
    labels(account_rk, label) USING KEY (account_rk) AS (
        SELECT DISTINCT account_rk, account_rk FROM links
        UNION ALL
        SELECT other, min(labels.label) FROM labels JOIN links USING (account_rk)
        JOIN recurring.labels AS known ON known.account_rk = other
        WHERE labels.label < known.label GROUP BY other)
    SELECT account_rk, label AS component_rk, count(*) OVER (PARTITION BY label) AS component_size
    FROM labels"""

FUNDS_TRACE = """
    WITH RECURSIVE
    transfers AS MATERIALIZED (
        SELECT DISTINCT debit_account_rk AS payer, credit_account_rk AS payee, oper_date
        FROM ft_posting_f WHERE credit_amount > 0),
    arrivals(account_rk, day, hops) USING KEY (account_rk, day) AS (
        SELECT DISTINCT payee, oper_date, 1 FROM transfers
        WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
        UNION ALL
        SELECT DISTINCT payee, oper_date, hops + 1
        FROM arrivals JOIN transfers ON payer = account_rk AND oper_date >= day
        WHERE (payee, oper_date) NOT IN (SELECT (account_rk, day) FROM recurring.arrivals))
    SELECT account_rk, min(day) AS first_reached, min(hops) AS min_hops
    FROM arrivals SEMI JOIN md_account_d USING (account_rk) GROUP BY account_rk"""
