"""Travel time and fare expressions."""

from __future__ import annotations

from dataclasses import dataclass

from kerbflow.functions.scalars import literal, is_between

# Mean traffic speed in km/h for the hours 0 to 23.
HOURLY_SPEED_KMH = (
    42,
    45,
    47,
    47,
    45,
    40,
    32,
    18,
    16,
    25,
    30,
    28,
    22,
    20,
    28,
    30,
    28,
    15,
    14,
    14,
    30,
    35,
    38,
    42,
)


@dataclass(frozen=True)
class RushHour:
    """A rush-hour period with speed multipliers for inbound (towards centre) and outbound trips."""

    first_hour: int
    last_hour: int
    inbound_factor: float
    outbound_factor: float


RUSH_HOURS = (RushHour(7, 9, 0.75, 1.05), RushHour(17, 20, 1.05, 0.80))


@dataclass(frozen=True)
class FareRates:
    """Taximeter rates: base fare, per kilometre and per minute."""

    flag_fall: float
    per_km: float
    per_minute: float

    def charge(self, distance_km: str, seconds: str) -> str:
        """Compute the unrounded fare for a ride."""
        return (
            f"{literal(self.flag_fall)} + {literal(self.per_km)} * ({distance_km})"
            f" + {literal(self.per_minute)} * (({seconds}) / 60)"
        )


@dataclass(frozen=True)
class Tariff:
    """A day and night tariff, defaulting to the city's rates."""

    day: FareRates = FareRates(7.0, 3.5, 0.6)
    night: FareRates = FareRates(10.5, 5.25, 0.9)
    day_hours: tuple[int, int] = (6, 19)
    minimum: float = 10.0
    coin: float = 0.5

    def fare(self, distance_km: str, seconds: str, hour: str) -> str:
        """Compute the fare for a ride starting in ``hour``.

        The result is rounded half to even to a multiple of ``coin``.
        """
        day_fare = self.day.charge(distance_km, seconds)
        night_fare = self.night.charge(distance_km, seconds)
        charge = f"IF({is_between(hour, *self.day_hours)}, {day_fare}, {night_fare})"
        increments = (
            f"rint(greatest({charge}, {literal(self.minimum)}) / {literal(self.coin)})"
        )
        return f"({increments} * {literal(self.coin)})"


CITY_TARIFF = Tariff()


def traffic_speed_kmh(hour: str, is_inbound: str) -> str:
    """Return the mean speed for an hour of the day, adjusted for direction during rush hours."""
    speeds = ", ".join(literal(float(speed)) for speed in HOURLY_SPEED_KMH)
    factors = " ".join(
        f"WHEN {is_between(hour, rush.first_hour, rush.last_hour)}"
        f" THEN IF({is_inbound}, {literal(rush.inbound_factor)}, {literal(rush.outbound_factor)})"
        for rush in RUSH_HOURS
    )
    return f"(get(array({speeds}), {hour}) * CASE {factors} ELSE 1D END)"


def travel_seconds(distance_km: str, speed_kmh: str, min_seconds: int) -> str:
    """Compute the travel time in whole seconds, or ``min_seconds`` if it is lower or null."""
    return f"greatest(floor(({distance_km}) / ({speed_kmh}) * 3600), {min_seconds})"
