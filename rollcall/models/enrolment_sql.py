"""DuckDB SQL for :mod:`rollcall.models.enrolment`."""

from rollcall.plans.schools_sql import CLASSES, KEY, PUPILS

FORECAST_ENROLMENT = f"""
    SELECT co_entidade, count(*)::INT AS years,
           (count(*) * sum(x * pupils) - sum(x) * sum(pupils))
               / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope,
           max(x) + 1 AS forecast_year,
           greatest(avg(pupils) + slope * (forecast_year - avg(x)), 0) AS forecast
    FROM (SELECT *, nu_ano_censo AS x FROM {PUPILS})
    WHERE co_entidade IS NOT NULL AND x BETWEEN 2020 AND 2030 AND pupils IS NOT NULL
    GROUP BY co_entidade HAVING count(*) >= 3"""

IMPUTE_CLASS_COUNTS = f"""
    WITH schools AS (
        SELECT * FROM {PUPILS} LEFT JOIN {CLASSES} USING ({KEY})
        WHERE nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL AND pupils > 0),
    fits AS (
        SELECT nu_ano_censo, count(*) AS n, count(DISTINCT pupils) AS sizes,
               covar_pop(ln(classes), ln(pupils)) / var_pop(ln(pupils)) AS slope,
               avg(ln(pupils)) AS mean_x, avg(ln(classes)) AS mean_y
        FROM schools WHERE classes > 0 GROUP BY ALL)
    SELECT {KEY}, pupils, coalesce(n, 0) AS training_schools,
           if(sizes > 1, exp(mean_y + slope * (ln(pupils) - mean_x)), NULL) AS estimated_classes
    FROM schools LEFT JOIN fits USING (nu_ano_censo) WHERE classes IS NULL OR classes <= 0"""
