WITH {{feed_rows}}
SELECT row_no, sector, pantallas, butacas, butacas / pantallas AS seats_per_screen,
       median(butacas / pantallas) OVER (PARTITION BY sector) AS sector_median,
       CASE WHEN seats_per_screen > 4 * sector_median THEN 'high'
            WHEN seats_per_screen < sector_median / 4 THEN 'low' END AS direction
FROM typed_rows WHERE pantallas > 0 AND butacas IS NOT NULL
QUALIFY direction IS NOT NULL
