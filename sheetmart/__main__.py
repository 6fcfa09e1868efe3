from sheetmart.cli import main

main()
