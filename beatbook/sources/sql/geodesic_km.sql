-- Vincenty's inverse formula on WGS-84. Each one-element list binds a name to a value.
[[[[[[
    6356.752314245179 * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))))
    * (s - b * sin(s) * (g.m + b / 4 * (cos(s) * (2 * g.m ** 2 - 1)
        - b / 6 * g.m * (4 * sin(s) ** 2 - 3) * (4 * g.m ** 2 - 3))))
    FOR b IN [u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))]][1]
    FOR u IN [g.k * 6.739496742276434e-3]][1]
    FOR s IN [g.s]][1]
    FOR g IN [list_reduce(
        [{'w': e.l, 's': 0e0, 'k': 0e0, 'm': 0e0} FOR step IN range(10)],
        lambda t, unused: [[[[[
            {'w': e.l + (1 - c) / 298.257223563 * h
                * (z + c * sin(z) * (m + c * cos(z) * (2 * m * m - 1))),
             's': z, 'k': k, 'm': m}
            FOR c IN [k / 16 / 298.257223563 * (4 + (4 - 3 * k) / 298.257223563)]][1]
            FOR m IN [cos(z) - 2 * sin(e.p) * sin(e.q) / greatest(k, 1e-300)]][1]
            FOR k IN [1 - h * h]][1]
            FOR h IN [cos(e.p) * cos(e.q) * sin(t.w) / greatest(sin(z), 1e-300)]][1]
            FOR z IN [atan2(
                sqrt((cos(e.q) * sin(t.w)) ** 2
                    + (cos(e.p) * sin(e.q) - sin(e.p) * cos(e.q) * cos(t.w)) ** 2),
                sin(e.p) * sin(e.q) + cos(e.p) * cos(e.q) * cos(t.w))]][1]
    )]][1]
    FOR e IN [{'p': atan(r * tan(radians(lat))), 'q': atan(r * tan(radians(lat2))),
               'l': radians(lon2 - lon)}]][1]
    FOR r IN [1 - 1 / 298.257223563e0]][1]
