SELECT file_id, line_no, terminal_id, company_id, subregion_id, vehicle_class_id
FROM ${present_values}
LEFT JOIN terminals ON terminals.name = terminal_name
LEFT JOIN companies ON companies.name = company_name
LEFT JOIN subregions ON subregions.name = subregion
LEFT JOIN vehicle_classes ON vehicle_classes.name = vehicle_class
