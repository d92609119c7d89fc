QUALIFY row_number() OVER (PARTITION BY sym, s ORDER BY o DESC, h DESC, l DESC, c DESC) = 1
