WITH {readings}
SELECT t.*, c.clamp, c.label, c.appliance FROM typed t
LEFT JOIN circuits c ON t.site_id = c.site_id AND t.entity_id = c.entity_id
