-- Score per tract (operational preset): 1 + flags, missing counting 0.
SELECT fid, geoid,
  CAST(1 + list_sum(list_transform(f, lambda x: CASE WHEN x = -999 OR x IS NULL THEN 0 ELSE x END)) AS INTEGER) AS svi,
  CAST(len(list_filter(f, lambda x: x = 1)) AS INTEGER) AS n_flags,
  CAST(len(list_filter(f, lambda x: x = -999)) AS INTEGER) AS n_missing
FROM (SELECT fid, geoid, [F_POV150, F_UNEMP, F_HBURD, F_UNINSUR, F_AGE65, F_AGE17, F_DISABL, F_LIMENG, F_MUNIT,
                          F_MOBILE, F_CROWD, F_NOVEH, F_GROUPQ] AS f FROM tracts)
