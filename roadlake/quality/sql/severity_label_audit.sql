SELECT
    classificacao_acidente AS source_label,
    rule_label,
    count(*) AS accidents,
    CASE
        WHEN source_label = 'NA' THEN 'repaired'
        WHEN replace(source_label, 'í', 'i') = rule_label THEN 'agrees'
        WHEN replace(source_label, 'í', 'i')
            IN ('Com Vitimas Fatais', 'Com Vitimas Feridas', 'Sem Vitimas') THEN 'conflicts'
        ELSE 'unknown'
    END AS verdict
FROM extract_readings
WHERE complete
GROUP BY source_label, rule_label
