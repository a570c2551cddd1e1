-- Where each of the eight fields stands, for the files whose header has them all.
SELECT file_id,
       [list_position(fields, header) FOR header IN [
           'nombre_terminal', 'nombre_empresa', 'subregion', 'nombre_ciudad_origen', 'clase_vehiculo',
           'fecha_salida', 'fecha_llegada', 'cantidad_pasajeros'
       ]] AS places
FROM ${file_lines}
WHERE record_no = 0 AND list_count(places) = 8
