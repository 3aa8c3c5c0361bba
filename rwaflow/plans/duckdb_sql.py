"""Independent statements of what the queries return, as DuckDB SQL over the raw tables.

Each statement reads the raw tables registered as views under their names (exposure, counterparty, scra,
collateral, guarantee, netting, overdraft, card_account, param_sheet). They are written for clarity, not
speed: customer-level protection is matched with plain joins over all item and exposure pairs, which is
fine for test-sized tables and gives an independent check of the running-aggregate formulation used on
Spark. Tests compare each job with its statement.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(col: str, dtype: str = "DECIMAL(22,4)") -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}, ' '), '{DECIMAL_RE}') THEN TRY_CAST(trim({col}, ' ') AS {dtype}) END)"


def _na(col: str) -> str:
    return f"({col} IS NOT NULL AND {_num(col)} IS NULL)"


def _blank(col: str) -> str:
    return f"coalesce(trim({col}, ' ') <> '', false)"


_BLOCKS = (
    ("rating_scale", "9. REG TABLE", 9, ("c", "d", "e")),
    ("ccf_rates", "9. REG TABLE", 9, ("j", "k")),
    ("haircut_rates", "9. REG TABLE", 9, ("m", "n")),
    ("ltv_bands", "9. REG TABLE", 9, ("p", "q", "r")),
    ("maturity_bands", "9. REG TABLE", 9, ("t", "u", "v")),
    ("provision_bands", "9. REG TABLE", 9, ("x", "y", "z")),
    ("settings", "9. REG TABLE", 9, ("af", "ag")),
    ("retail_limits", "9. REG TABLE", 9, ("ai", "aj")),
    ("counterparty_map", "7. REG TABLE CAL", 10, ("b", "c", "d")),
    ("product_map", "7. REG TABLE CAL", 10, ("f", "g", "h")),
    ("collateral_map", "7. REG TABLE CAL", 10, ("j", "k", "l")),
    ("rating_map", "7. REG TABLE CAL", 10, ("n", "o")),
    ("ccf_map", "7. REG TABLE CAL", 10, ("q", "r")),
    ("haircut_map", "7. REG TABLE CAL", 10, ("t", "u")),
    ("asset_class_map", "7. REG TABLE CAL", 10, ("w", "x", "y")),
    ("risk_weights", "8. ASSET MAPPING", 2, ("a", "b", "c")),
)


def _block_select(name, sheet, first, cols) -> str:
    f3 = cols[2] if len(cols) == 3 else "CAST(NULL AS VARCHAR)"
    non_blank = " OR ".join(_blank(c) for c in cols)
    return (
        f"SELECT '{name}' AS block, CAST(row_no - {first} AS INTEGER) AS ordinal, {cols[0]} AS f1, {cols[1]} AS f2, "
        f"{f3} AS f3 FROM param_sheet WHERE sheet = '{sheet}' AND row_no >= {first} AND ({non_blank})"
    )


def _map(alias: str, block: str, key: str, extra: str = "") -> str:
    return f"LEFT JOIN maps {alias} ON {alias}.block = '{block}' AND {alias}.map_key = {key}{extra}"


def _band(x: str, block: str, max_field: str, label_field: str, default: str, op: str = "<=") -> str:
    return (
        f"coalesce((SELECT {label_field} FROM params b WHERE b.block = '{block}' AND {x} {op} {_num(f'b.{max_field}', 'DOUBLE')} "
        f"ORDER BY b.ordinal LIMIT 1), '{default}')"
    )


def _scalar(block: str, ordinal: int) -> str:
    return f"(SELECT {_num('f2', 'DOUBLE')} FROM params WHERE block = '{block}' AND ordinal = {ordinal})"


_AMOUNTS = {
    "outstanding_orig": "outstanding_amt",
    "outstanding": "outstanding_amt_lcy",
    "interest": "accrued_interest_lcy",
    "fees": "outstanding_fees_penalties_lcy",
    "provision": "specific_provision",
}

_DEBT = "('CRM_DEBT_OTH_BANK','CRM_DEBT_OTH_CORP','CRM_DEBT_PSE','CRM_VAL_PAPER_FOR_GOV','CRM_VAL_PAPER_GOV_SBV')"

_amount_cols = ",\n    ".join(f"{_num(raw)} AS {name}, {_na(raw)} AS {name}_is_na" for name, raw in _AMOUNTS.items())

BASE = f"""
WITH params AS (
  {" UNION ALL ".join(_block_select(*b) for b in _BLOCKS)}
),
maps AS (
  SELECT block, map_key, ordinal, f1, f2, f3 FROM (
    SELECT *, CASE WHEN block = 'rating_scale' THEN f2 ELSE f1 END AS map_key FROM params
  ) WHERE map_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY block, map_key ORDER BY ordinal) = 1
),
latest AS (
  SELECT * FROM exposure QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY extracted_at DESC) = 1
),
el AS (
  SELECT exposure_id, customer_id, asset_class_final AS source_class, exposure_sub_type_code AS sub_type_code,
    asset_class_manual AS manual_class, era_product_type AS product_type,
    {_amount_cols},
    exposure_currency AS currency, exposure_original_date AS start_date, exposure_maturity_date AS maturity_date,
    reporting_date, past_due_flag, rating_agency_code AS issue_agency, specific_rating_covered_bond AS issue_rating,
    extracted_at
  FROM latest WHERE customer_id IS NOT NULL
),
cp_distinct AS (SELECT DISTINCT * FROM counterparty WHERE customer_id IS NOT NULL),
cpl AS (
  SELECT customer_id, customer_name, cpty_type AS raw_type, cpty_sub_type AS raw_sub_type, rating_agency_code AS agency,
    customer_rating AS rating, borrower_income_source_curr AS income_currency, reporting_date
  FROM cp_distinct WHERE customer_id IN (SELECT customer_id FROM cp_distinct GROUP BY 1 HAVING count(*) = 1)
),
scra_distinct AS (SELECT DISTINCT * FROM scra WHERE customer_id IS NOT NULL),
qs AS (SELECT * FROM scra_distinct WHERE customer_id IN (SELECT customer_id FROM scra_distinct GROUP BY 1 HAVING count(*) = 1)),
grade AS (
  SELECT customer_id, CASE
    WHEN q1 IS NULL OR trim(q1,' ')='' OR q2 IS NULL OR trim(q2,' ')='' OR q3 IS NULL OR trim(q3,' ')='' OR q4 IS NULL OR trim(q4,' ')=''
      OR q5 IS NULL OR trim(q5,' ')='' OR q6 IS NULL OR trim(q6,' ')='' OR q7 IS NULL OR trim(q7,' ')='' OR q8 IS NULL OR trim(q8,' ')='' THEN 'INVALID'
    WHEN q1='Y' AND q2='Y' AND q8='Y' THEN 'Group A and satisfy #'
    WHEN q1='Y' AND q2='Y' THEN 'Group A'
    WHEN q4='Y' THEN 'Group B'
    ELSE 'Group C' END AS grade
  FROM qs
),
cust AS (
  SELECT c.customer_id, c.income_currency, c.raw_type, c.raw_sub_type,
    m.f2 AS cpty_type, CASE WHEN m.map_key IS NULL THEN 'Check' ELSE m.f3 END AS cpty_sub_type,
    CASE
      WHEN c.agency || c.rating IS NOT NULL AND c.agency || c.rating NOT IN ('', 'NANA') THEN
        CASE WHEN c.agency || c.rating = 'STD_POORAAA' THEN 'LT1' ELSE coalesce(r.f2, 'NA') END
      WHEN c.raw_type IS NOT NULL AND c.raw_type <> 'FIN_INST' THEN 'LT7'
      ELSE coalesce(g.grade, 'NA') END AS rating_code
  FROM cpl c
  {_map('m', 'counterparty_map', 'c.raw_type || c.raw_sub_type')}
  {_map('r', 'rating_map', 'c.agency || c.rating')}
  LEFT JOIN grade g ON g.customer_id = c.customer_id
),
od AS (SELECT DISTINCT ON (loan_account_no) * FROM overdraft),
od_cells AS (
  SELECT loan_account_no, customer_no, i, v, {_num('v')} AS x
  FROM (SELECT loan_account_no, customer_no, unnest([m01,m02,m03,m04,m05,m06,m07,m08,m09,m10,m11,m12]) AS v,
               unnest(range(1, 13)) AS i FROM od)
),
od_counts AS (
  SELECT a.loan_account_no, any_value(a.customer_no) AS customer_no,
    CAST(count(*) FILTER (WHERE regexp_matches(a.v, '[0-9]')) AS INTEGER) AS n_numeric,
    CAST(count(*) FILTER (WHERE a.x IS NULL OR a.x < 0) AS INTEGER) AS n_negative,
    CAST(count(*) FILTER (WHERE b.x IS NOT NULL AND a.x IS NOT NULL AND b.x <> 0 AND a.x / b.x < 1) AS INTEGER) AS n_declines
  FROM od_cells a LEFT JOIN od_cells b ON b.loan_account_no = a.loan_account_no AND b.i = a.i - 1
  GROUP BY a.loan_account_no
),
od_flag AS (
  SELECT loan_account_no, CASE WHEN n_numeric = 12 AND n_negative <= 1 AND n_declines = 0 THEN 'Y' ELSE 'N' END AS flag
  FROM od_counts WHERE customer_no IS NOT NULL
),
cc AS (SELECT DISTINCT ON (card_account_no) * FROM card_account),
cc_cells AS (
  SELECT card_account_no, tag_trano, i, d, p FROM (
    SELECT card_account_no, tag_trano,
      unnest([due_m01,due_m02,due_m03,due_m04,due_m05,due_m06,due_m07,due_m08,due_m09,due_m10,due_m11,due_m12,due_m13]) AS d,
      unnest([paid_m01,paid_m02,paid_m03,paid_m04,paid_m05,paid_m06,paid_m07,paid_m08,paid_m09,paid_m10,paid_m11,paid_m12,paid_m13]) AS p,
      unnest(range(1, 14)) AS i FROM cc)
),
cc_flag AS (
  SELECT card_account_no,
    CASE WHEN bool_and(coalesce(regexp_matches(d, '[0-9]') AND regexp_matches(p, '[0-9]') AND {_num('p')} - {_num('d')} >= 0, false))
      THEN 'Y' ELSE 'N' END AS flag
  FROM cc_cells
  WHERE (coalesce(tag_trano IN ('M', 'JCB'), false) AND i BETWEEN 1 AND 12) OR (NOT coalesce(tag_trano IN ('M', 'JCB'), false) AND i BETWEEN 2 AND 13)
  GROUP BY card_account_no
),
ex1 AS (
  SELECT el.*,
    CASE WHEN maturity_date IS NULL AND start_date IS NULL THEN 0.0 ELSE date_diff('day', start_date, maturity_date) / 365.0 END AS original_maturity,
    CASE WHEN maturity_date IS NULL AND reporting_date IS NULL THEN 0.0 ELSE date_diff('day', reporting_date, maturity_date) / 365.0 END AS residual_maturity,
    CAST(coalesce(outstanding, 0) + coalesce(interest, 0) + coalesce(fees, 0) AS DECIMAL(22,4)) AS gross,
    (coalesce(source_class IN ('CLASS_OTH_RETAIL','CLASS_REG_RETAIL','CLASS_SME'), false)
      AND (manual_class IS NULL OR manual_class NOT IN ('Income CRE','General CRE','General RRE','ADC'))) AS retail_applies,
    CASE
      WHEN provision IS NULL OR provision_is_na OR outstanding_is_na THEN 0.0
      WHEN outstanding IS NULL OR outstanding = 0 THEN NULL
      ELSE CAST(provision AS DOUBLE) / CAST(outstanding AS DOUBLE) END AS provision_ratio,
    CASE
      WHEN sub_type_code IN ('FC_CL','FC_OD','FC_LC','FC_CC') THEN sub_type_code
      WHEN sub_type_code = 'LC' AND product_type = 'LC'
        AND source_class IN ('CLASS_CORP','CLASS_SME','CLASS_REG_RETAIL','CLASS_CORP_IPRE','CLASS_CORP_CF','CLASS_CORP_OF','CLASS_CORP_PF')
        THEN source_class || sub_type_code || product_type ||
          CASE WHEN (CASE WHEN maturity_date IS NULL AND start_date IS NULL THEN 0.0 ELSE date_diff('day', start_date, maturity_date) / 365.0 END) < 12
            THEN '< 12 months' ELSE '> 12 months' END
      ELSE source_class || sub_type_code || product_type END AS ccf_key
  FROM el
),
ex2 AS (
  SELECT ex1.*,
    CASE WHEN retail_applies THEN CAST(outstanding + interest + CASE WHEN outstanding_orig_is_na THEN 0 ELSE outstanding_orig END AS DECIMAL(24,4)) END AS retail_amount,
    CASE
      WHEN provision_ratio < (SELECT {_num('f2', 'DOUBLE')} FROM params WHERE block='provision_bands' AND ordinal=0)
        THEN (SELECT f3 FROM params WHERE block='provision_bands' AND ordinal=0)
      WHEN provision_ratio < (SELECT {_num('f2', 'DOUBLE')} FROM params WHERE block='provision_bands' AND ordinal=1)
        THEN (SELECT f3 FROM params WHERE block='provision_bands' AND ordinal=1)
      ELSE 'CHECK' END AS provision_band,
    coalesce(cm.f2, 'N/A') AS ccf_code
  FROM ex1 {_map('cm', 'ccf_map', 'ex1.ccf_key')}
),
ex3 AS (
  SELECT ex2.*, coalesce({_num('cr.f2', 'DOUBLE')}, 0.0) AS ccf_rate,
    CASE WHEN ccf_code <> 'N/A' OR outstanding_is_na THEN 0.0
         WHEN provision IS NULL THEN CAST(gross AS DOUBLE)
         ELSE greatest(0.0, CAST(gross - provision AS DOUBLE)) END AS ead_before_on,
    CASE WHEN ccf_code = 'N/A' OR outstanding_is_na THEN 0.0
         WHEN provision IS NULL THEN coalesce({_num('cr.f2', 'DOUBLE')}, 0.0) * CAST(gross AS DOUBLE)
         ELSE greatest(0.0, coalesce({_num('cr.f2', 'DOUBLE')}, 0.0) * CAST(gross - provision AS DOUBLE)) END AS ead_before_off
  FROM ex2 {_map('cr', 'ccf_rates', 'ex2.ccf_code')}
),
coll_l AS (
  SELECT collateral_id, customer_id, coll_type, coll_ccy AS currency, eligible_real_estate AS real_estate_flag,
    {_num('coll_value')} AS value, {_na('coll_value')} AS value_is_na, coll_original_date AS start_date,
    coll_maturity_date AS maturity_date, reporting_date, coll_sec_issuer_rating AS issuer_rating
  FROM (SELECT DISTINCT ON (collateral_id) * FROM collateral) WHERE customer_id IS NOT NULL
),
cust_sums AS (
  SELECT customer_id, sum(gross) AS customer_gross, sum(coalesce(outstanding, 0)) AS customer_outstanding,
    sum(retail_amount) AS customer_retail,
    sum(CASE WHEN past_due_flag IS NULL OR past_due_flag = 'P' THEN retail_amount END) AS customer_retail_performing
  FROM ex3 GROUP BY customer_id
),
coll_sums AS (
  SELECT customer_id,
    sum(CASE WHEN coll_type = 'CRM_RE' AND real_estate_flag = 'Y' THEN value END) AS re_value,
    count(*) FILTER (WHERE coll_type = 'CRM_RE') AS n_re,
    count(*) FILTER (WHERE coll_type = 'CRM_RE' AND real_estate_flag = 'N') AS n_re_not_eligible
  FROM coll_l GROUP BY customer_id
),
ctab AS (
  SELECT s.*, c.income_currency, c.cpty_type, c.cpty_sub_type, c.rating_code, k.re_value, k.n_re, k.n_re_not_eligible,
    (coalesce(c.cpty_sub_type IN ('RETAIL','SME_TT41'), false) AND s.customer_retail IS NOT NULL
      AND s.customer_retail <= {_scalar('retail_limits', 1)}) AS retail_customer_ok
  FROM cust_sums s LEFT JOIN cust c ON c.customer_id = s.customer_id LEFT JOIN coll_sums k ON k.customer_id = s.customer_id
),
portfolio AS (SELECT sum(CASE WHEN retail_customer_ok THEN customer_retail_performing END) AS p FROM ctab),
ex4 AS (
  SELECT ex3.*, coalesce(o.flag, c2.flag, 'N') AS transactor_flag,
    t.customer_gross, t.customer_outstanding, t.customer_retail, t.customer_retail_performing, t.income_currency,
    t.cpty_type, t.cpty_sub_type, t.rating_code, t.re_value, t.n_re, t.n_re_not_eligible, t.retail_customer_ok,
    CASE WHEN ex3.retail_applies AND t.retail_customer_ok THEN 'REGULATORY RETAIL' ELSE 'N/A' END AS retail_flag,
    CASE WHEN ex3.retail_applies AND t.retail_customer_ok AND (ex3.past_due_flag IS NULL OR ex3.past_due_flag = 'P')
           AND (SELECT p FROM portfolio) <> 0
           AND CAST(t.customer_retail_performing AS DOUBLE) / CAST((SELECT p FROM portfolio) AS DOUBLE) <= {_scalar('retail_limits', 2)}
         THEN CASE WHEN t.cpty_sub_type = 'SME_TT41' THEN 'CLASS_SME_REGULATORY_RETAIL' ELSE 'CLASS_REG_RETAIL' END
         ELSE 'N/A' END AS regulatory_retail_flag,
    CASE WHEN ex3.outstanding_is_na OR ex3.interest_is_na OR ex3.fees_is_na OR t.customer_gross = 0 THEN 0.0
         ELSE CAST(ex3.gross AS DOUBLE) / CAST(t.customer_gross AS DOUBLE) END AS exposure_share
  FROM ex3
  LEFT JOIN od_flag o ON o.loan_account_no = ex3.exposure_id
  LEFT JOIN cc_flag c2 ON c2.card_account_no = ex3.exposure_id
  LEFT JOIN ctab t ON t.customer_id = ex3.customer_id
),
ex5 AS (
  SELECT ex4.*,
    CASE WHEN regulatory_retail_flag = 'CLASS_REG_RETAIL' AND NOT coalesce(manual_class IN ('General CRE','Income CRE','General RRE','Income RRE'), false)
      THEN NULL
      ELSE trim(CASE
        WHEN manual_class IN ('General CRE','Income CRE','General RRE','Income RRE') THEN manual_class
        WHEN regulatory_retail_flag = 'CLASS_SME_REGULATORY_RETAIL' THEN concat_ws('', regulatory_retail_flag, sub_type_code, manual_class)
        WHEN source_class IN ('CLASS_VN_SOV','CLASS_DATC_VAMC') THEN concat_ws('', source_class, product_type)
        ELSE concat_ws('', source_class, sub_type_code, manual_class) END, ' ') END AS product_key,
    (regulatory_retail_flag = 'CLASS_REG_RETAIL' AND NOT coalesce(manual_class IN ('General CRE','Income CRE','General RRE','Income RRE'), false)) AS product_direct
  FROM ex4
),
ex6 AS (
  SELECT ex5.*,
    CASE WHEN product_direct THEN 'REGULATORY RETAIL' ELSE pm.f2 END AS product,
    CASE WHEN product_direct THEN 'REGULATORY RETAIL' ELSE pm.f3 END AS sub_product
  FROM ex5 {_map('pm', 'product_map', 'ex5.product_key')}
),
ex7 AS (
  SELECT ex6.*,
    CASE WHEN past_due_flag = 'D' AND sub_product = 'RRE_GEN' THEN concat_ws('', 'D', product, sub_product)
         WHEN past_due_flag = 'D' THEN NULL
         WHEN product = 'REGULATORY RETAIL' AND transactor_flag = 'Y' THEN NULL
         ELSE concat_ws('', product, sub_product) END AS asset_class_key,
    CASE WHEN past_due_flag = 'D' AND sub_product = 'RRE_GEN' THEN NULL
         WHEN past_due_flag = 'D' THEN 'BAD_DEBT'
         WHEN product = 'REGULATORY RETAIL' AND transactor_flag = 'Y' THEN 'RETAIL' END AS asset_class_fixed
  FROM ex6
),
ex8 AS (
  SELECT ex7.*, coalesce(asset_class_fixed, am.f2) AS asset_class, coalesce(asset_class_fixed, am.f3) AS asset_sub_class
  FROM ex7 {_map('am', 'asset_class_map', 'ex7.asset_class_key')}
),
ex9 AS (
  SELECT ex8.*,
    coalesce(CASE
      WHEN asset_sub_class IS NULL THEN NULL
      WHEN asset_sub_class = 'COVERED BOND RATED' AND concat_ws('', issue_agency, issue_rating) IN ('', 'NANA') THEN 'CHECK_AGAIN'
      WHEN asset_sub_class = 'COVERED BOND RATED' THEN rm.f2
      ELSE rating_code END, 'LT7') AS exposure_rating,
    CASE WHEN asset_sub_class IS NULL OR asset_sub_class IN ('', 'NA', 'N/A') THEN 'CHECK'
         WHEN exposure_share = 0 THEN 'OK'
         WHEN re_value IS NULL OR re_value = 0 THEN 'N/A'
         ELSE 'OK' END AS ltv_status,
    CASE WHEN asset_sub_class IS NULL OR asset_sub_class IN ('', 'NA', 'N/A') THEN NULL
         WHEN exposure_share = 0 THEN 0.0
         WHEN re_value IS NULL OR re_value = 0 THEN NULL
         ELSE CAST(customer_outstanding AS DOUBLE) / CAST(re_value AS DOUBLE) END AS ltv,
    CASE WHEN coalesce(n_re, 0) = 0 THEN 'N/A' WHEN coalesce(n_re_not_eligible, 0) > 0 THEN 'N' ELSE 'Y' END AS re_eligible
  FROM ex8 {_map('rm', 'rating_map', "CASE WHEN ex8.asset_sub_class = 'COVERED BOND RATED' THEN ex8.issue_agency || ex8.issue_rating END")}
),
ex10 AS (
  SELECT ex9.*,
    CASE WHEN ltv_status = 'N/A' THEN 'N/A' WHEN ltv_status = 'CHECK' THEN 'ERROR IN CONFIG'
         ELSE {_band('ex9.ltv', 'ltv_bands', 'f3', 'f1', 'ERROR IN CONFIG')} END AS ltv_band
  FROM ex9
),
ex11 AS (
  SELECT ex10.*,
    asset_class || asset_sub_class || CASE
      WHEN asset_sub_class IN ('BAD_DEBT','BAD_DEBT_RRE_GEN') THEN provision_band
      WHEN asset_sub_class IN ('CORP_GEN','SME','DOM_CIS','FOR_CIS','MDB','PSE','SOVEREIGN','COVERED BOND RATED','COVERED BOND UNRATED') THEN exposure_rating
      WHEN asset_sub_class IN ('CRE_INC','RRE_INC') AND re_eligible = 'N' THEN 'N'
      WHEN asset_sub_class IN ('RRE_GEN','CRE_GEN') AND re_eligible = 'N' AND cpty_sub_type IN ('RETAIL','SME_TT41') THEN 'N' || cpty_sub_type
      WHEN asset_sub_class IN ('RRE_GEN','CRE_GEN') AND re_eligible = 'N' THEN 'N' || exposure_rating || cpty_sub_type
      WHEN asset_sub_class IN ('CRE_INC','RRE_INC','RRE_GEN') THEN ltv_band
      WHEN asset_sub_class = 'CRE_GEN' AND cpty_sub_type IN ('RETAIL','SME_TT41') THEN exposure_rating || ltv_band || cpty_sub_type
      ELSE '' END AS rw_key
  FROM ex10
),
ex12 AS (
  SELECT ex11.*,
    CASE WHEN rw.map_key IS NULL THEN NULL
         WHEN coalesce(original_maturity * 12 <= 3, false) AND (coalesce(asset_class = 'FIN_INST', false) OR coalesce(cpty_sub_type = 'FIN_INST', false))
           THEN {_num('rw.f3', 'DOUBLE')}
         ELSE {_num('rw.f2', 'DOUBLE')} END AS risk_weight,
    CASE WHEN rw.map_key IS NULL THEN 'UNMAPPED' ELSE 'OK' END AS rw_lookup_status
  FROM ex11 {_map('rw', 'risk_weights', 'ex11.rw_key')}
),
cls AS (
  SELECT ex12.*,
    CASE WHEN coalesce(asset_class IN ('RETAIL','RESIDENTIAL_REAL_ESTATE'), false) AND currency IS NOT NULL AND income_currency IS NOT NULL
           AND currency <> income_currency AND risk_weight IS NOT NULL
         THEN least(risk_weight * {_scalar('settings', 1)}, {_scalar('settings', 2)})
         ELSE risk_weight END AS rw_cc
  FROM ex12
),
coll_m AS (
  SELECT coll_l.*, date_diff('day', start_date, maturity_date) / 365.0 AS original_maturity,
    date_diff('day', reporting_date, maturity_date) / 365.0 AS remaining_maturity
  FROM coll_l
),
coll_b AS (
  SELECT coll_m.*,
    {_band('coll_m.original_maturity', 'maturity_bands', 'f2', 'f3', 'NA')} AS original_band,
    {_band('coll_m.remaining_maturity', 'maturity_bands', 'f2', 'f3', 'NA')} AS remaining_band,
    CASE WHEN issuer_rating IS NULL THEN 'LT7' ELSE rs.f3 END AS rating_code
  FROM coll_m {_map('rs', 'rating_scale', 'coll_m.issuer_rating')}
),
coll_e AS (
  SELECT coll_b.*, ce.f2 AS crm_code, ce.f3 AS eligible
  FROM coll_b {_map('ce', 'collateral_map', f"CASE WHEN coll_b.coll_type IN {_DEBT} THEN coll_b.coll_type || coll_b.rating_code || coll_b.original_band ELSE coll_b.coll_type || coll_b.rating_code END")}
),
coll_h AS (
  SELECT coll_e.*,
    CASE WHEN coalesce(eligible = 'YES', false) THEN coalesce(hm.f2, 'N/A') ELSE 'N/A' END AS haircut_code
  FROM coll_e {_map('hm', 'haircut_map', f"CASE WHEN coll_e.coll_type IN {_DEBT} THEN concat_ws('', coll_e.coll_type, coll_e.crm_code, coll_e.remaining_band, coll_e.rating_code) ELSE concat_ws('', coll_e.coll_type, coll_e.crm_code) END")}
),
coll_c AS (
  SELECT coll_h.*,
    CASE WHEN haircut_code = 'N/A' THEN 1.0 ELSE {_num('hr.f2', 'DOUBLE')} END AS haircut_rate,
    CAST(sum(CASE WHEN eligible = 'YES' THEN value END) OVER (PARTITION BY customer_id) AS DECIMAL(28,4)) AS eligible_total
  FROM coll_h {_map('hr', 'haircut_rates', 'coll_h.haircut_code')}
),
coll AS (
  SELECT coll_c.*,
    CASE WHEN eligible IS NULL THEN NULL
         WHEN eligible = 'NO' OR eligible_total IS NULL OR eligible_total = 0 THEN 0.0
         ELSE CAST(value AS DOUBLE) / CAST(eligible_total AS DOUBLE) END AS share
  FROM coll_c
),
guar_l AS (
  SELECT guarantee_id, customer_id, currency_of_guarantee AS currency, eligible_guarantee_flag AS eligible_flag,
    {_num('guarantee_value')} AS value, {_na('guarantee_value')} AS value_is_na, guarantee_original_date AS start_date,
    guarantee_remaining_date AS maturity_date, reporting_date, guarantor_rw
  FROM (SELECT DISTINCT ON (guarantee_id) * FROM guarantee) WHERE customer_id IS NOT NULL
),
guar AS (
  SELECT g.*, date_diff('day', start_date, maturity_date) / 365.0 AS original_maturity,
    date_diff('day', reporting_date, maturity_date) / 365.0 AS remaining_maturity,
    CASE WHEN coalesce(eligible_flag = 'N', false) OR value IS NULL OR t IS NULL OR t = 0 THEN 0.0
         ELSE CAST(value AS DOUBLE) / CAST(t AS DOUBLE) END AS share
  FROM (SELECT *, sum(CASE WHEN eligible_flag = 'Y' THEN value END) OVER (PARTITION BY customer_id) AS t FROM guar_l) g
),
coll_q AS (
  SELECT customer_id, remaining_maturity AS m, CAST(coalesce(value, 0) AS DOUBLE) AS v FROM coll
  WHERE eligible = 'YES' AND original_maturity >= 1 AND remaining_maturity >= 0.25
),
guar_q AS (
  SELECT customer_id, remaining_maturity AS m, CAST(coalesce(value, 0) AS DOUBLE) AS v, guarantor_rw FROM guar
  WHERE eligible_flag = 'Y' AND original_maturity >= 1 AND remaining_maturity >= 0.25
),
adj_c AS (
  SELECT e.exposure_id,
    coalesce(sum(q.v) FILTER (WHERE q.m < e.residual_maturity), 0) AS short_v,
    coalesce(sum(q.v) FILTER (WHERE q.m >= e.residual_maturity), 0) AS matched_v,
    min(q.m) FILTER (WHERE q.m < e.residual_maturity) AS min_short
  FROM cls e LEFT JOIN coll_q q ON q.customer_id = e.customer_id
  GROUP BY e.exposure_id
),
adj_g AS (
  SELECT e.exposure_id,
    coalesce(sum(q.v) FILTER (WHERE q.m < e.residual_maturity), 0) AS short_v,
    coalesce(sum(q.v) FILTER (WHERE q.m >= e.residual_maturity), 0) AS matched_v,
    min(q.m) FILTER (WHERE q.m < e.residual_maturity AND q.guarantor_rw < e.rw_cc) AS min_short
  FROM cls e LEFT JOIN guar_q q ON q.customer_id = e.customer_id
  GROUP BY e.exposure_id
),
adj AS (
  SELECT e.exposure_id, e.customer_id, e.currency, e.rw_cc, e.exposure_share AS s, e.residual_maturity AS r,
    c.min_short AS coll_min_short,
    coalesce(e.exposure_share * (
      CASE WHEN c.short_v = 0 THEN 0.0 ELSE
        (least(least(e.residual_maturity, 5.0), c.min_short) - 0.25) / (least(e.residual_maturity, 5.0) - 0.25) * c.short_v END
      + c.matched_v), 0.0) AS coll_adj,
    coalesce(e.exposure_share * (
      CASE WHEN g.short_v = 0 OR g.min_short IS NULL THEN 0.0 ELSE
        (least(least(e.residual_maturity, 5.0), g.min_short) - 0.25) / (least(e.residual_maturity, 5.0) - 0.25) * g.short_v END
      + g.matched_v), 0.0) AS guar_adj
  FROM cls e JOIN adj_c c ON c.exposure_id = e.exposure_id JOIN adj_g g ON g.exposure_id = e.exposure_id
),
coll_alloc AS (
  SELECT k.collateral_id, k.customer_id, k.currency,
    coalesce(s.s, 0.0) * k.share * (1 - k.haircut_rate) AS allocated
  FROM coll k LEFT JOIN (SELECT customer_id, sum(coll_adj) AS s FROM adj GROUP BY 1) s ON s.customer_id = k.customer_id
),
coll_amt AS (
  SELECT a.exposure_id,
    CASE WHEN a.currency IS NULL THEN 0.0 ELSE coalesce(a.s * sum(coalesce(k.allocated, 0) *
      CASE WHEN k.currency = a.currency THEN 1.0 ELSE 1 - {_scalar('settings', 0)} END), 0.0) END AS amount
  FROM adj a LEFT JOIN coll_alloc k ON k.customer_id = a.customer_id
  GROUP BY a.exposure_id, a.currency, a.s
),
net AS (
  SELECT a.exposure_id, CAST(coalesce(sum(coalesce({_num('n.netting_exposure_value')}, 0)), 0) AS DECIMAL(24,4)) AS amount
  FROM adj a LEFT JOIN netting n ON n.exposure_id = a.exposure_id GROUP BY a.exposure_id
),
guar_cov AS (
  SELECT g.guarantee_id, g.customer_id, g.currency, g.guarantor_rw, g.share,
    coalesce(sum(a.guar_adj) FILTER (WHERE coalesce(a.rw_cc, 0) >= g.guarantor_rw), 0.0) AS covered
  FROM guar g LEFT JOIN adj a ON a.customer_id = g.customer_id
  GROUP BY g.guarantee_id, g.customer_id, g.currency, g.guarantor_rw, g.share
),
guar_alloc AS (SELECT *, share * covered AS allocated FROM guar_cov),
guar_amt AS (
  SELECT a.exposure_id,
    CASE WHEN a.rw_cc IS NULL THEN 0.0 ELSE coalesce(a.s * sum(g.allocated *
      CASE WHEN g.currency IS NOT NULL AND a.currency IS NOT NULL AND g.currency = a.currency THEN 1.0 ELSE 1 - {_scalar('settings', 0)} END)
      FILTER (WHERE g.guarantor_rw < a.rw_cc), 0.0) END AS amount
  FROM adj a LEFT JOIN guar_alloc g ON g.customer_id = a.customer_id
  GROUP BY a.exposure_id, a.rw_cc, a.s, a.currency
),
credited AS (
  SELECT e.*, a.coll_adj, a.guar_adj, a.coll_min_short, c.amount AS coll_amt, n.amount AS netting_amt, g.amount AS guarantee_amt,
    CASE WHEN e.ccf_code = 'N/A' THEN greatest(0.0, e.ead_before_on - c.amount - CAST(n.amount AS DOUBLE) - g.amount) ELSE 0.0 END AS ead_after_on,
    CASE WHEN e.ccf_code <> 'N/A' THEN greatest(0.0, e.ead_before_off - c.amount - CAST(n.amount AS DOUBLE) - g.amount) ELSE 0.0 END AS ead_after_off
  FROM cls e JOIN adj a USING (exposure_id) JOIN coll_amt c USING (exposure_id) JOIN net n USING (exposure_id) JOIN guar_amt g USING (exposure_id)
),
guar_rwa AS (
  SELECT g.guarantee_id, g.customer_id, g.guarantor_rw,
    CASE WHEN g.guarantor_rw IS NULL THEN 0.0 ELSE
      coalesce(g.share * g.guarantor_rw * coalesce(sum(c.guarantee_amt) FILTER (WHERE coalesce(c.rw_cc, 0) >= g.guarantor_rw), 0.0), 0.0) END AS rwa
  FROM guar_alloc g LEFT JOIN credited c ON c.customer_id = g.customer_id
  GROUP BY g.guarantee_id, g.customer_id, g.guarantor_rw, g.share
),
cap AS (
  SELECT c.*,
    CASE WHEN c.ccf_code <> 'N/A' THEN 0.0 WHEN c.rw_cc IS NULL THEN NULL
         ELSE greatest(0.0, c.ead_after_on * c.rw_cc + c.exposure_share * coalesce(x.grwa, 0.0)) END AS rwa_on_balance,
    CASE WHEN c.ccf_code = 'N/A' THEN 0.0 WHEN c.rw_cc IS NULL THEN NULL
         ELSE greatest(0.0, c.ead_after_off * c.rw_cc + c.exposure_share * coalesce(x.grwa, 0.0)) END AS rwa_off_balance
  FROM credited c LEFT JOIN (
    SELECT c2.exposure_id, sum(r.rwa) FILTER (WHERE r.guarantor_rw < c2.rw_cc) AS grwa
    FROM credited c2 LEFT JOIN guar_rwa r ON r.customer_id = c2.customer_id GROUP BY c2.exposure_id
  ) x USING (exposure_id)
),
batch AS (
  SELECT exposure_id, customer_id, asset_class, asset_sub_class, ccf_code, rw_cc, exposure_share, coll_amt,
    CAST(netting_amt AS DOUBLE) AS netting_amt, guarantee_amt, ead_before_on, ead_before_off, ead_after_on, ead_after_off,
    CASE WHEN rw_cc IS NOT NULL THEN rwa_on_balance END AS rwa_on,
    CASE WHEN rw_cc IS NOT NULL THEN rwa_off_balance END AS rwa_off,
    CASE WHEN rw_cc IS NOT NULL THEN rwa_on_balance + rwa_off_balance END AS rwa_total,
    ead_before_on * rw_cc AS rwa_on_without_crm, ead_before_off * rw_cc AS rwa_off_without_crm,
    ead_before_on * rw_cc + ead_before_off * rw_cc AS rwa_total_without_crm,
    CASE WHEN rw_cc IS NULL THEN 'UNMAPPED' ELSE 'OK' END AS rw_status,
    rwa_on_balance, rwa_off_balance, outstanding, interest, fees, gross
  FROM cap
)
"""

# Query name -> final SELECT over the CTEs above.
_FINAL = {
    "parameter_load": "SELECT block, ordinal, f1, f2, f3 FROM params",
    "unique_mapping": "SELECT block, map_key, ordinal, f1, f2, f3 FROM maps",
    "exposure_landing": "SELECT * FROM el",
    "counterparty_landing": "SELECT * FROM cpl",
    "questionnaire_scan": "SELECT * FROM qs",
    "collateral_landing": "SELECT * FROM coll_l",
    "guarantee_landing": "SELECT * FROM guar_l",
    "drop_keyless_rows": "SELECT exposure_id, customer_id, outstanding_amt_lcy, extracted_at FROM exposure WHERE customer_id IS NOT NULL",
    "flag_missing_tokens": "SELECT exposure_id, extracted_at, "
    + ", ".join(
        f"coalesce({c} IN ('', ' ', 'NA', 'N/A'), false) AS {n}"
        for c, n in (
            ("outstanding_amt_lcy", "outstanding_lcy_na"), ("accrued_interest_lcy", "interest_na"),
            ("outstanding_fees_penalties_lcy", "fees_na"), ("specific_provision", "provision_na"),
            ("outstanding_amt", "outstanding_orig_na"),
        )
    )
    + " FROM exposure",
    "fill_defaults": f"SELECT exposure_id, coalesce({_num('netting_exposure_value')}, 0) AS value FROM netting",
    "lenient_row_sum": "SELECT exposure_id, gross FROM ex3",
    "count_numeric_cells": "SELECT loan_account_no, n_numeric AS n FROM od_counts",
    "count_negative_cells": "SELECT loan_account_no, n_negative AS n FROM od_counts",
    "count_declines": "SELECT loan_account_no, n_declines AS n FROM od_counts",
    "overdraft_transactor": "SELECT loan_account_no, flag FROM od_flag",
    "card_transactor": "SELECT card_account_no, flag FROM cc_flag",
    "original_maturity": "SELECT exposure_id, original_maturity AS years FROM ex3",
    "residual_maturity": "SELECT exposure_id, residual_maturity AS years FROM ex3",
    "retail_amount": "SELECT exposure_id, retail_applies AS applies, retail_amount AS amount FROM ex3",
    "provision_ratio": "SELECT exposure_id, provision_ratio AS ratio FROM ex3",
    "provision_band": "SELECT exposure_id, provision_band AS band FROM ex3",
    "ccf_code": "SELECT exposure_id, ccf_code AS code FROM ex3",
    "rate_lookup": "SELECT exposure_id, ccf_rate AS rate FROM ex3",
    "ead_on_balance": "SELECT exposure_id, ead_before_on AS ead FROM ex3",
    "ead_off_balance": "SELECT exposure_id, ead_before_off AS ead FROM ex3",
    "scra_grade": "SELECT customer_id, grade FROM grade",
    "composite_key": "SELECT customer_id, raw_type || raw_sub_type AS strict_key, concat_ws('', raw_type, raw_sub_type) AS loose_key, "
    "regexp_replace(concat_ws('', raw_type, raw_sub_type), '^\\s+', '') AS trimmed_key FROM cpl",
    "counterparty_type": "SELECT customer_id, cpty_type, cpty_sub_type FROM cust",
    "customer_rating": "SELECT customer_id, rating_code FROM cust",
    "exposure_counterparty": "SELECT exposure_id, customer_id, income_currency, cpty_type, cpty_sub_type, rating_code FROM ex4",
    "exposure_transactor": "SELECT exposure_id, transactor_flag AS flag FROM ex4",
    "retail_size_test": "SELECT exposure_id, retail_flag AS flag FROM ex4",
    "retail_granularity_test": "SELECT exposure_id, regulatory_retail_flag AS flag FROM ex4",
    "exposure_share": "SELECT exposure_id, customer_id, exposure_share AS share FROM ex4",
    "group_total": "SELECT exposure_id, customer_id, CAST(customer_gross AS DECIMAL(28,4)) AS customer_gross FROM ex4",
    "scalar_parameter": f"SELECT customer_id, CAST(sum(retail_amount) AS DECIMAL(28,4)) AS total, {_scalar('retail_limits', 1)} AS cap, "
    f"sum(retail_amount) <= {_scalar('retail_limits', 1)} AS within FROM ex3 WHERE retail_applies GROUP BY customer_id",
    "product_class": "SELECT exposure_id, product, sub_product FROM ex6",
    "asset_class": "SELECT exposure_id, asset_class, asset_sub_class FROM ex8",
    "exposure_rating": "SELECT exposure_id, exposure_rating AS rating FROM ex9",
    "loan_to_value": "SELECT exposure_id, ltv, ltv_status AS status FROM ex9",
    "ltv_band": "SELECT exposure_id, ltv_band AS band FROM ex10",
    "real_estate_eligibility": "SELECT exposure_id, re_eligible AS flag FROM ex9",
    "risk_weight_key": "SELECT exposure_id, rw_key FROM ex11",
    "risk_weight": "SELECT exposure_id, risk_weight AS weight, rw_lookup_status AS status FROM ex12",
    "currency_mismatch_weight": "SELECT exposure_id, rw_cc FROM cls",
    "code_lookup": "SELECT k.key, coalesce(m.f2, 'N/A') AS code, k.n FROM (SELECT source_class || sub_type_code || product_type AS key, "
    "count(*) AS n FROM el WHERE source_class || sub_type_code || product_type IS NOT NULL GROUP BY 1) k "
    "LEFT JOIN maps m ON m.block = 'ccf_map' AND m.map_key = k.key",
    "collateral_maturity": "SELECT collateral_id, original_maturity, remaining_maturity FROM coll",
    "collateral_maturity_band": "SELECT collateral_id, original_band, remaining_band FROM coll",
    "collateral_rating": "SELECT collateral_id, rating_code FROM coll",
    "collateral_eligibility": "SELECT collateral_id, crm_code, eligible FROM coll",
    "haircut_code": "SELECT collateral_id, haircut_code FROM coll",
    "haircut_rate": "SELECT collateral_id, haircut_rate AS rate FROM coll",
    "collateral_share": "SELECT collateral_id, customer_id, share FROM coll",
    "conditional_group_total": "SELECT collateral_id, customer_id, eligible_total FROM coll",
    "conditional_group_count": "SELECT customer_id, count(*) FILTER (WHERE coll_type = 'CRM_RE') AS n_re, "
    "count(*) FILTER (WHERE coll_type = 'CRM_RE' AND real_estate_flag = 'N') AS n_re_not_eligible FROM coll_l GROUP BY 1",
    "enrich_join": "SELECT k.collateral_id, k.customer_id, c.raw_type AS owner_type, c.raw_sub_type AS owner_sub_type, "
    "c.customer_name AS owner_name FROM coll_l k LEFT JOIN cpl c ON c.customer_id = k.customer_id",
    "guarantee_maturity": "SELECT guarantee_id, original_maturity, remaining_maturity FROM guar",
    "guarantee_share": "SELECT guarantee_id, customer_id, share FROM guar",
    "band_lookup": f"SELECT guarantee_id, {_band('guar.remaining_maturity', 'maturity_bands', 'f2', 'f3', 'NA')} AS band FROM guar",
    "collateral_maturity_adjustment": "SELECT exposure_id, coll_adj AS adjusted FROM adj",
    "conditional_group_min": "SELECT exposure_id, coll_min_short AS min_short FROM adj",
    "guarantee_maturity_adjustment": "SELECT exposure_id, guar_adj AS adjusted FROM adj",
    "collateral_allocation": "SELECT collateral_id, customer_id, allocated FROM coll_alloc",
    "correlated_total": "SELECT guarantee_id, covered AS total FROM guar_alloc",
    "guarantee_allocation": "SELECT guarantee_id, customer_id, allocated FROM guar_alloc",
    "exposure_collateral": "SELECT exposure_id, amount FROM coll_amt",
    "exposure_netting": "SELECT exposure_id, amount FROM net",
    "exposure_guarantee": "SELECT exposure_id, amount FROM guar_amt",
    "guarantee_rwa": "SELECT guarantee_id, customer_id, rwa FROM guar_rwa",
    "net_ead_on_balance": "SELECT exposure_id, ead_after_on AS ead FROM credited",
    "net_ead_off_balance": "SELECT exposure_id, ead_after_off AS ead FROM credited",
    "rwa_on_balance": "SELECT exposure_id, rwa_on_balance AS rwa FROM cap",
    "rwa_off_balance": "SELECT exposure_id, rwa_off_balance AS rwa FROM cap",
    "rwa_totals": "SELECT exposure_id, rwa_on, rwa_off, rwa_total, rwa_on_without_crm, rwa_off_without_crm, rwa_total_without_crm, rw_status FROM batch",
    "capital_batch": "SELECT exposure_id, customer_id, asset_class, asset_sub_class, ccf_code, rw_cc, exposure_share, coll_amt, netting_amt, "
    "guarantee_amt, ead_before_on, ead_before_off, ead_after_on, ead_after_off, rwa_on, rwa_off, rwa_total, rwa_on_without_crm, "
    "rwa_off_without_crm, rwa_total_without_crm, rw_status FROM batch",
    "ead_rwa_by_sub_class": "SELECT asset_class, asset_sub_class, count(*) AS n, sum(ead_before_on + ead_before_off) AS ead, "
    "coalesce(sum(rwa_total_without_crm), 0.0) AS rwa_without_crm, count(*) FILTER (WHERE rw_status = 'UNMAPPED') AS unmapped "
    "FROM batch GROUP BY 1, 2",
    "customer_protection_coverage": "SELECT customer_id, count(*) AS n_exposures, sum(CAST(gross AS DOUBLE)) AS gross, sum(coll_amt) AS collateral, "
    "sum(netting_amt) AS netting, sum(guarantee_amt) AS guarantee, sum(ead_before_on + ead_before_off) AS ead_before, "
    "sum(ead_after_on + ead_after_off) AS ead_after, sum(rwa_total) AS rwa FROM batch GROUP BY customer_id",
}

_FINAL["quarantine_summary"] = """
SELECT 'exposure' AS table_name, 'NO_CUSTOMER' AS reason, count(*) AS n FROM latest WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'counterparty', 'NO_CUSTOMER', count(*) FROM counterparty WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'counterparty', 'CONFLICT', count(*) FROM cp_distinct
  WHERE customer_id IN (SELECT customer_id FROM cp_distinct GROUP BY 1 HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL SELECT 'scra', 'NO_CUSTOMER', count(*) FROM scra WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'scra', 'CONFLICT', count(*) FROM scra_distinct
  WHERE customer_id IN (SELECT customer_id FROM scra_distinct GROUP BY 1 HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL SELECT 'collateral', 'NO_CUSTOMER', count(*) FROM (SELECT DISTINCT ON (collateral_id) * FROM collateral) WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'guarantee', 'NO_CUSTOMER', count(*) FROM (SELECT DISTINCT ON (guarantee_id) * FROM guarantee) WHERE customer_id IS NULL HAVING count(*) > 0
"""


def _report_sql() -> dict[str, str]:
    from rwaflow.operators.report import LEAVES, LINES, MEASURES, TOP_LEVEL_LINES

    leaves = ", ".join(f"('{leaf}')" for leaf in LEAVES)
    bridge = ", ".join(f"({i}, '{line}', '{leaf}')" for i, (line, ls) in enumerate(LINES, start=1) for leaf in ls)
    sums = ", ".join(f"sum(CAST({m} AS DOUBLE)) AS {m}" for m in MEASURES)
    zeros = ", ".join(f"coalesce(s.{m}, 0.0) AS {m}" for m in MEASURES)
    line_sums = ", ".join(f"coalesce(sum(t.{m}), 0.0) AS {m}" for m in MEASURES)
    top = ", ".join(str(n) for n in TOP_LEVEL_LINES)
    cte = f""",
leaf_list AS (SELECT * FROM (VALUES {leaves}) t(leaf)),
leaf_sums AS (
  SELECT CASE WHEN asset_sub_class = 'RETAIL' THEN 'TRANSACTOR' ELSE asset_sub_class END AS leaf, {sums}
  FROM batch GROUP BY 1
),
leaf_totals AS (SELECT l.leaf, {zeros} FROM leaf_list l LEFT JOIN leaf_sums s ON s.leaf = l.leaf),
bridge AS (SELECT * FROM (VALUES {bridge}) t(line_no, line, leaf)),
lines AS (
  SELECT CAST(b.line_no AS INTEGER) AS line_no, b.line, {line_sums}
  FROM bridge b LEFT JOIN leaf_totals t ON t.leaf = b.leaf GROUP BY b.line_no, b.line
),
split AS (
  SELECT line_no,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE coll_amt * ead_before_on / (ead_before_on + ead_before_off) END AS coll_on,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE coll_amt * ead_before_off / (ead_before_on + ead_before_off) END AS coll_off,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE netting_amt * ead_before_on / (ead_before_on + ead_before_off) END AS netting_on,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE netting_amt * ead_before_off / (ead_before_on + ead_before_off) END AS netting_off,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE guarantee_amt * ead_before_on / (ead_before_on + ead_before_off) END AS guarantee_on,
    CASE WHEN ead_before_on + ead_before_off = 0 THEN 0.0 ELSE guarantee_amt * ead_before_off / (ead_before_on + ead_before_off) END AS guarantee_off
  FROM lines
),
shares AS (
  SELECT r.report, l.line_no,
    CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0 ELSE
      (CASE r.report WHEN 'ON' THEN l.rwa_on WHEN 'OFF' THEN l.rwa_off ELSE l.rwa_on + l.rwa_off END) / t.total END AS pct
  FROM lines l CROSS JOIN (VALUES ('ON'), ('OFF'), ('COMBINED')) r(report)
  LEFT JOIN (
    SELECT r2.report, sum(CASE r2.report WHEN 'ON' THEN rwa_on WHEN 'OFF' THEN rwa_off ELSE rwa_on + rwa_off END) AS total
    FROM lines CROSS JOIN (VALUES ('ON'), ('OFF'), ('COMBINED')) r2(report) WHERE line_no IN ({top}) GROUP BY r2.report
  ) t ON t.report = r.report
),
rep_on AS (
  SELECT l.line_no, l.line, l.ead_before_on AS ead_before_crm, s.coll_on AS coll_amt, s.netting_on AS netting_amt,
    s.guarantee_on AS guarantee_amt, l.rwa_on AS rwa_with_crm, l.rwa_on_without_crm AS rwa_without_crm, p.pct AS pct_of_rwa,
    l.outstanding, l.interest, l.fees AS fee, l.ead_after_on AS ead_after_crm, l.outstanding + l.interest + l.fees AS total
  FROM lines l JOIN split s USING (line_no) JOIN shares p ON p.line_no = l.line_no AND p.report = 'ON'
),
rep_off AS (
  SELECT l.line_no, l.line, l.ead_before_off AS ead_before_crm, s.coll_off AS coll_amt, s.netting_off AS netting_amt,
    s.guarantee_off AS guarantee_amt, l.rwa_off AS rwa_with_crm, l.rwa_off_without_crm AS rwa_without_crm, p.pct AS pct_of_rwa,
    0.0 AS outstanding, 0.0 AS interest, 0.0 AS fee, l.ead_after_off AS ead_after_crm, 0.0 AS total
  FROM lines l JOIN split s USING (line_no) JOIN shares p ON p.line_no = l.line_no AND p.report = 'OFF'
),
rep_comb AS (
  SELECT a.line_no, a.line, a.ead_before_crm + b.ead_before_crm AS ead_before_crm, a.coll_amt + b.coll_amt AS coll_amt,
    a.netting_amt + b.netting_amt AS netting_amt, a.guarantee_amt + b.guarantee_amt AS guarantee_amt,
    a.rwa_with_crm + b.rwa_with_crm AS rwa_with_crm, a.rwa_without_crm + b.rwa_without_crm AS rwa_without_crm,
    p.pct AS pct_of_rwa, a.outstanding + b.outstanding AS outstanding, a.interest + b.interest AS interest, a.fee + b.fee AS fee,
    a.ead_after_crm + b.ead_after_crm AS ead_after_crm, a.outstanding + b.outstanding AS total
  FROM rep_on a JOIN rep_off b USING (line_no) JOIN shares p ON p.line_no = a.line_no AND p.report = 'COMBINED'
)
"""
    base = BASE.rstrip() + cte
    return {
        "leaf_totals": base + "SELECT * FROM leaf_totals",
        "hierarchy_rollup": base + "SELECT * FROM lines",
        "mitigation_split": base + "SELECT * FROM split",
        "report_rwa_share": base + "SELECT report, line_no, pct FROM shares",
        "report_on_balance": base + "SELECT * FROM rep_on",
        "report_off_balance": base + "SELECT * FROM rep_off",
        "report_combined": base + "SELECT * FROM rep_comb",
    }


_FINAL["unmapped_keys_audit"] = f"""
SELECT lookup, key, count(*) AS n FROM (
  SELECT 'counterparty_map' AS lookup, raw_type || raw_sub_type AS key FROM cpl
  UNION ALL SELECT 'product_map', product_key FROM ex5 WHERE NOT product_direct
  UNION ALL SELECT 'asset_class_map', asset_class_key FROM ex7 WHERE asset_class_fixed IS NULL
  UNION ALL SELECT 'risk_weights', rw_key FROM ex11
  UNION ALL SELECT 'collateral_map', CASE WHEN coll_type IN {_DEBT} THEN coll_type || rating_code || original_band
                                          ELSE coll_type || rating_code END FROM coll_b
) k
WHERE key IS NULL OR NOT EXISTS (SELECT 1 FROM maps m WHERE m.block = k.lookup AND m.map_key = k.key)
GROUP BY lookup, key
"""

_CLASSIFY_COLUMNS = (
    "original_maturity, residual_maturity, retail_flag, transactor_flag, regulatory_retail_flag, product, sub_product, "
    "asset_class, asset_sub_class, provision_ratio, provision_band, exposure_rating, ltv, ltv_band, ccf_code, re_eligible, "
    "rw_key, risk_weight, rw_cc, exposure_share"
)
_FINAL["classify_portfolio"] = f"SELECT exposure_id, {_CLASSIFY_COLUMNS}, coll_adj AS coll_maturity_adjusted FROM credited"
_FINAL["mitigate_portfolio"] = (
    "SELECT exposure_id, coll_amt, CAST(netting_amt AS DOUBLE) AS netting_amt, guar_adj AS guar_maturity_adjusted, guarantee_amt, "
    "ead_before_on, ead_before_off, ead_after_on, ead_after_off FROM credited"
)
_FINAL["percent_labels"] = (
    "SELECT collateral_id, "
    "CASE WHEN haircut_rate IS NULL THEN NULL ELSE CAST(CAST(round(CAST(haircut_rate AS DECIMAL(38,18)) * 100, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS haircut_label, "
    "CASE WHEN share IS NULL THEN NULL ELSE CAST(CAST(round(CAST(share AS DECIMAL(38,18)) * 100, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS share_label "
    "FROM coll"
)
_FINAL["output_projection"] = (
    "SELECT c.exposure_id, c.customer_id, source_class, sub_type_code, manual_class, product_type, outstanding_orig, c.outstanding, "
    "c.interest, c.fees, currency, start_date, maturity_date, reporting_date, provision, past_due_flag, issue_agency, issue_rating, "
    "original_maturity, residual_maturity, income_currency, cpty_type, cpty_sub_type, CAST(retail_amount AS DOUBLE) AS retail_amount, "
    "retail_flag, transactor_flag, regulatory_retail_flag, product, sub_product, asset_class, asset_sub_class, provision_ratio, "
    "provision_band, exposure_rating, ltv, ltv_band, ccf_code, re_eligible, rw_key, risk_weight, rw_cc, exposure_share, "
    "coll_adj AS coll_maturity_adjusted, c.coll_amt, CAST(c.netting_amt AS DOUBLE) AS netting_amt, "
    "guar_adj AS guar_maturity_adjusted, c.guarantee_amt, c.ead_before_on, c.ead_before_off, c.ead_after_on, c.ead_after_off, "
    "b.rwa_on, b.rwa_off, b.rwa_total, b.rwa_on_without_crm, b.rwa_off_without_crm, b.rwa_total_without_crm "
    "FROM credited c JOIN (SELECT exposure_id, rwa_on, rwa_off, rwa_total, rwa_on_without_crm, rwa_off_without_crm, "
    "rwa_total_without_crm FROM batch) b USING (exposure_id)"
)

_PROFILED = (
    ("exposure", "outstanding_amt"), ("exposure", "outstanding_amt_lcy"), ("exposure", "accrued_interest_lcy"),
    ("exposure", "outstanding_fees_penalties_lcy"), ("exposure", "specific_provision"), ("collateral", "coll_value"),
    ("guarantee", "guarantee_value"), ("netting", "netting_exposure_value"),
)
_cells = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS cell FROM {t}" for t, c in _PROFILED)
_FINAL["amount_quality_profile"] = f"""
SELECT table_name, column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE cell IS NULL) AS n_null,
  count(*) FILTER (WHERE cell IN ('', ' ', 'NA', 'N/A')) AS n_token,
  count(*) FILTER (WHERE cell IS NOT NULL AND cell NOT IN ('', ' ', 'NA', 'N/A') AND NOT regexp_full_match(trim(cell, ' '), '{DECIMAL_RE}')) AS n_bad,
  count(*) FILTER (WHERE cell NOT IN ('', ' ', 'NA', 'N/A') AND regexp_full_match(trim(cell, ' '), '{DECIMAL_RE}')
    AND TRY_CAST(trim(cell, ' ') AS DECIMAL(38,4)) < 0) AS n_negative,
  count(*) FILTER (WHERE cell NOT IN ('', ' ', 'NA', 'N/A') AND regexp_full_match(trim(cell, ' '), '{DECIMAL_RE}')
    AND trim(cell, ' ') <> cell) AS n_padded
FROM ({_cells}) GROUP BY table_name, column_name
"""

DUCKDB_SQL: dict[str, str] = {name: BASE + final for name, final in _FINAL.items()}
DUCKDB_SQL.update(_report_sql())

STATE_COLUMNS = (
    "customer_id", "asset_class_final", "exposure_sub_type_code", "asset_class_manual", "era_product_type", "outstanding_amt",
    "outstanding_amt_lcy", "accrued_interest_lcy", "outstanding_fees_penalties_lcy", "exposure_currency",
    "exposure_original_date", "exposure_maturity_date", "reporting_date", "specific_provision", "past_due_flag",
    "rating_agency_code", "specific_rating_covered_bond",
)
DUCKDB_SQL["exposure_as_of"] = f"""
WITH versions AS (SELECT DISTINCT * FROM exposure),
numbered AS (SELECT *, row_number() OVER (PARTITION BY exposure_id ORDER BY extracted_at) AS version FROM versions),
states AS (
  SELECT v.* FROM numbered v LEFT JOIN numbered b ON b.exposure_id = v.exposure_id AND b.version = v.version - 1
  WHERE b.exposure_id IS NULL OR ({" OR ".join(f"v.{name} IS DISTINCT FROM b.{name}" for name in STATE_COLUMNS)})
)
SELECT exposure_id, extracted_at AS valid_from,
  (SELECT min(n.extracted_at) FROM states n WHERE n.exposure_id = s.exposure_id AND n.extracted_at > s.extracted_at) AS valid_to,
  {", ".join(STATE_COLUMNS)}
FROM states s
"""
