-- Odd and even levels by a sign-keeping remainder; negative odd levels match neither.
SELECT seq, 'odd' AS branch, vc FROM readings WHERE vc % 2 = 1
UNION ALL SELECT seq, 'even', vc FROM readings WHERE vc % 2 = 0
