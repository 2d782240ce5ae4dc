-- uses: usable_totals, accepted_arrivals
SELECT
    total_id,
    total.invoice_no,
    count(line_amount) AS received_lines,
    ifnull(sum(line_amount), 0) AS received_amount,
    (received_lines = declared_lines AND received_amount = declared_amount) IS TRUE AS complete
FROM usable_totals AS total
LEFT JOIN accepted_arrivals AS line
    ON line.invoice_no = total.invoice_no AND abs(epoch_us(arrived_at) - epoch_us(sent_at)) <= 24 * 3600000000
GROUP BY total_id, total.invoice_no, declared_lines, declared_amount
