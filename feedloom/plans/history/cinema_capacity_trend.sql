SELECT *, lag(snapshot_date) OVER days AS previous_date,
       cant_pantallas - lag(cant_pantallas) OVER days AS pantallas_change,
       cant_butacas - lag(cant_butacas) OVER days AS butacas_change,
       max(cant_butacas) OVER days AS peak_butacas
FROM (SELECT provincia, snapshot_date, {{cinema_measures}}
      FROM venue_snapshots WHERE source = 'cines' AND provincia IS NOT NULL GROUP BY provincia, snapshot_date)
WINDOW days AS (PARTITION BY provincia ORDER BY snapshot_date)
