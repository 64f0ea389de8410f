-- Share of each bike type within each rider type.
SELECT member_casual, rideable_type, rides,
       100.0::DOUBLE * rides / sum(rides) OVER (PARTITION BY member_casual) AS share_pct
FROM (SELECT member_casual, rideable_type, CAST(count(*) AS BIGINT) AS rides
      FROM stage_trips GROUP BY ALL)
