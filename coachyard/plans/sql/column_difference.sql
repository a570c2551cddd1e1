SELECT origin_city_id, terminal_id, peak_passengers - offpeak_passengers AS peak_minus_offpeak FROM ${conditional_pivot}
