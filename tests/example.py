"""A synthetic CSV feed file, small enough to compute expected results by hand.

It covers trips on both sides of every peak-hour boundary, a city name shared by two subregions, an exact duplicate,
negative durations, ties, means and shares at rounding midpoints, and four records with missing values.
"""

from datetime import date, datetime

CHRISTMAS = date(2024, 12, 25)
AS_OF = datetime(2025, 1, 15)

HEADER = (
    "nombre_terminal;nombre_empresa;subregion;nombre_ciudad_origen;clase_vehiculo;"
    "fecha_salida;fecha_llegada;cantidad_pasajeros\n"
)

DELIVERY = f"""{HEADER}\
Norte;Alfa;Oriente;Rionegro;Bus;25/12/2024 04:59;25/12/2024 05:59;10
Norte;Alfa;Oriente;Rionegro;Bus;25/12/2024 4:59;25/12/2024 6:00;13
Norte;Beta;Oriente;La Unión;Buseta;25/12/2024 08:00;25/12/2024 09:59;40
Norte;Beta;Pacífico;La Unión;Bus;24/12/2024 23:00;25/12/2024 10:00;37
Norte;Beta;Urabá;Turbo;Bus;24/12/2024 07:59;24/12/2024 15:59;30
Norte;Beta;Urabá;Turbo;Bus;24/12/2024 07:59;24/12/2024 15:59;30
Sur;Alfa;Suroeste;Andes;Bus;25/12/2024 16:02;25/12/2024 16:00;12
Sur;Alfa;Suroeste;Andes;Bus;25/12/2024 20:02;25/12/2024 19:59;11
Sur;Gama;Suroeste;Jardín;Taxi;25/12/2024 17:00;25/12/2024 20:00;23
Sur;Delta;Suroeste;Urrao;Taxi;25/12/2024 20:00;26/12/2024 00:00;0
Sur;Omega;Suroeste;Andes;Chiva;25/12/2024 10:00;25/12/2024 13:00;
Norte;Alfa;;Sonsón;Bus;25/12/2024 10:00;25/12/2024 13:00;9
Norte;NA;Oriente;Rionegro;Bus;25/12/2024 10:00;25/12/2024 11:00;9
Norte;Alfa;Oriente;Rionegro;Bus;;25/12/2024 11:00;9
"""


def make_csv_line(
    terminal: str = "Norte",
    company: str = "Alfa",
    departed_at: str = "25/12/2024 11:01",
    arrived_at: str = "25/12/2024 12:00",
    passengers: str = "7",
) -> str:
    """Build one CSV line to append to a feed file."""
    return f"{terminal};{company};Oriente;Rionegro;Bus;{departed_at};{arrived_at};{passengers}\n"
