SELECT b.*, setting_id, struct_pack(setting_id, sym) AS series_id,
    fast_span, slow_span, signal_span,
    14 AS rsi_period, 20 AS band_window, 14 AS atr_span, 14 AS dmi_period, band_width
FROM clean_bars AS b
JOIN indicator_settings ON least(fast_span, slow_span, signal_span) >= 2
