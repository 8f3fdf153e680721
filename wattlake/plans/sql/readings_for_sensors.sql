WITH {readings}
SELECT t.* FROM typed t
WHERE EXISTS (SELECT 1 FROM circuits c WHERE c.site_id = t.site_id AND c.entity_id = t.entity_id
              AND c.appliance IN ('dryer', 'water_heater'))
