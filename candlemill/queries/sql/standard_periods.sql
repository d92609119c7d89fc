12 AS fast_span, 26 AS slow_span, 9 AS signal_span, 14 AS rsi_period,
20 AS band_window, 14 AS atr_span, 14 AS dmi_period, 2.0::DOUBLE AS band_width
