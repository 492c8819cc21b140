"""DuckDB SQL of the cleaning rules, shared by the DuckDB statements of the jobs.

These statements restate the jobs independently in another engine so that
tests can compare results; the jobs themselves never run them.  They read
the raw tables registered as views under their own names.
"""


def money_sql(col: str) -> str:
    """SQL of the money value of a text column (``decimal(12,2)`` or null)."""
    stripped = f"regexp_replace(regexp_replace({col}, '[\\s$,]', '', 'g'), '^\\((.*)\\)$', '-\\1')"
    return (f"(CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({stripped} AS DECIMAL(12,2)) END)")


def zip_sql(col: str) -> str:
    """SQL of the 5-character zip value of a raw zip text."""
    t = f"trim({col})"
    cut = f"(CASE WHEN contains({t}, '-') THEN substr({t}, 1, 5) ELSE regexp_replace({t}, '\\.0?$', '') END)"
    padded = f"(CASE WHEN regexp_full_match({cut}, '[0-9]+') AND length({cut}) < 5 THEN lpad({cut}, 5, '0') ELSE {cut} END)"
    return f"NULLIF({padded}, '')"


def canonical_sql(col: str, allowed: list[str]) -> str:
    cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in allowed)
    return f"(CASE lower(trim({col})) {cases} END)"


def half_up_div_sql(n: str, d: str, scale: int) -> str:
    """``n / d`` of two integer expressions, rounded half-up to ``scale`` places, exactly."""
    unit = 10 ** scale
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {unit} + abs({d})) // (2 * abs({d}))))"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {step} END)"


def half_even_div_sql(n: str, d: str) -> str:
    """``n / d`` of two integer expressions (``d > 0``) rounded half-even to a whole number, exactly."""
    a = f"abs({n})"
    q = f"({a} // ({d}))"
    r = f"({a} - {q} * ({d}))"
    up = f"(CASE WHEN 2 * {r} > ({d}) OR (2 * {r} = ({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN ({d}) > 0 THEN CAST(sign({n}) * ({q} + {up}) AS DECIMAL(38,0)) END)"


def cents_sql(x: str) -> str:
    """A 2-place decimal expression as an integer number of cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def mean_sql(total: str, n: str, scale: int = 2) -> str:
    """Half-up rounded mean of a cents-exact decimal sum and a count."""
    return half_up_div_sql(cents_sql(total), f"CAST(({n}) * 100 AS HUGEINT)", scale)


def pct_change_sql(x: str, p: str) -> str:
    """Exact ``(x - p) / p * 100`` rounded half-up to 1 place, as a double; null when p is 0 or null."""
    return f"CAST({half_up_div_sql(cents_sql(f'({x}) - ({p})') + ' * 100', cents_sql(p), 1)} AS DOUBLE)"


BRANDS = ["Visa", "Mastercard", "Amex", "Discover"]
TYPES = ["Credit", "Debit", "Debit (Prepaid)"]
USE_CHIP = ["Swipe Transaction", "Online Transaction", "Chip Transaction"]

# Cleaned users, cards, transactions (with and without owner), categories and zips.
CLEAN_TABLES_CTE = f"""
users AS (
  SELECT DISTINCT id, current_age, retirement_age, birth_year, birth_month, gender,
    TRY_CAST(trim(latitude) AS DECIMAL(9,6)) AS latitude, TRY_CAST(trim(longitude) AS DECIMAL(9,6)) AS longitude,
    {money_sql('per_capita_income')} AS per_capita_income, {money_sql('yearly_income')} AS yearly_income,
    {money_sql('total_debt')} AS total_debt, credit_score, num_credit_cards
  FROM users_data),
cards AS (
  SELECT DISTINCT id, client_id, {canonical_sql('card_brand', BRANDS)} AS card_brand,
    {canonical_sql('card_type', TYPES)} AS card_type, card_number, expires, cvv,
    {canonical_sql('has_chip', ['YES', 'NO'])} AS has_chip, num_cards_issued,
    TRY_CAST(trunc({money_sql('credit_limit')}) AS INTEGER) AS credit_limit,
    acct_open_date, year_pin_last_changed, {canonical_sql('card_on_dark_web', ['Yes', 'No'])} AS card_on_dark_web
  FROM cards_data),
tx AS (
  SELECT DISTINCT id, "date", card_id, {money_sql('amount')} AS amount,
    {canonical_sql('use_chip', USE_CHIP)} AS use_chip, merchant_id, {zip_sql('zip')} AS zip, mcc
  FROM transactions_data),
txc AS (SELECT tx.*, cards.client_id FROM tx JOIN cards ON tx.card_id = cards.id),
mcc AS (SELECT TRY_CAST(trim(mcc_code) AS INTEGER) AS mcc_code, description FROM mcc_codes),
zips AS (
  SELECT zip, loc.c AS city, loc.s AS state FROM (
    SELECT zip, arg_min({{'c': merchant_city, 's': merchant_state}}, id) AS loc
    FROM (SELECT id, {zip_sql('zip')} AS zip, merchant_city, merchant_state FROM transactions_data)
    WHERE zip IS NOT NULL GROUP BY zip))
"""


def with_clean(body: str) -> str:
    """A statement over the cleaned tables; ``body`` adds CTEs (starting with a comma) or selects."""
    return f"WITH {CLEAN_TABLES_CTE.strip()}\n{body.strip()}"
