SELECT zip AS zip_code, o.flag AS old_flag, n.flag AS new_flag,
       CASE WHEN o.listings IS NULL THEN 'insert' WHEN n.listings IS NULL THEN 'delete'
            WHEN o.flag IS DISTINCT FROM n.flag THEN 'update' ELSE 'same' END AS action
FROM zip_flags o FULL JOIN revised_flags n USING (zip)
