SELECT
    ['element_feed', 'element', 'feed', 'total'][grouping(element, sflag) + 1] AS level,
    element,
    sflag,
    count(*) AS row_count,
    count(qflag) AS flagged_rows,
    count(*) FILTER (mflag = 'T') AS trace_rows,
    count(qflag) / count(*) AS flagged_share
FROM stage_observations
GROUP BY CUBE (element, sflag)
HAVING count(*) > 0
