"""DuckDB SQL for the final result of :mod:`rollcall.streaming.pairs`."""

from rollcall.plans.promotion_sql import WITH_LOADS

STREAM_PAIR_COUNTS = f"""{WITH_LOADS}
    SELECT m.load_id, m.nu_ano_censo, m.co_entidade, qt_mat_bas, m._loaded_at AS matriculas_at,
           qt_tur_bas, t._loaded_at AS turmas_at
    FROM sound_matriculas m LEFT JOIN sound_turmas t
      ON t.load_id = m.load_id AND t.nu_ano_censo = m.nu_ano_censo AND t.co_entidade = m.co_entidade
     AND abs(epoch_us(t._loaded_at) - epoch_us(m._loaded_at)) <= 3600000000"""
